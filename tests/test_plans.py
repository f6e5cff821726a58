"""Plan checks: no Python UDFs and no Cartesian products in any job's physical plan."""

import importlib
import inspect

import pytest

MODULES = ["meridian.plans.collections", "meridian.plans.activity", "meridian.plans.history",
           "meridian.plans.reconciliation", "meridian.plans.revenue", "meridian.plans.operations", "meridian.plans.estimates"]
WRITING = {"run_opportunity_snapshot"}
BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def jobs():
    for m in MODULES:
        mod = importlib.import_module(m)
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("run_") and f.__module__ == m and name not in WRITING:
                yield f"{m.rsplit('.', 1)[1]}.{name}", f


@pytest.mark.parametrize("name,job", list(jobs()), ids=[n for n, _ in jobs()])
def test_plan_is_native(spark, data_dir, name, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [b for b in BANNED if b in plan]
    assert not found, f"{name}: {found}"
