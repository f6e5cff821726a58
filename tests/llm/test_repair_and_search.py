"""Turn repair, hard negatives and repeated text against plain Python on small tables that the tests make up."""

import collections
import functools
import math
import random

import numpy as np
import pytest

from meridian.llm import hard_negatives, repeated_text, turn_repair
from meridian.llm.distance_tree import DistanceTree
from meridian.llm.repeat_transform import BREAK, repeated_starts

BEHIND = {"": "u", "s": "u", "a": "u", "u": "a"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, letters and turns of the cheapest repair, from all there are; turns are ``(role, text, fault)``."""
    @functools.cache
    def best(at, role, inserts):
        found = [(0, "", ())] if at == len(turns) and role in ("", "a") else []
        add = lambda letter, cost, turn, rest: found.append((cost + rest[0], letter + rest[1], turn + rest[2]))
        if inserts < 3:
            add("I", 3, ((NAMES[BEHIND[role]], ""),), best(at, BEHIND[role], inserts + 1))
        if at < len(turns):
            said, text, fault = turns[at]
            add("D", 4, (), best(at + 1, role, 0))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if said[:1] == BEHIND[role] or (said[:1] == "s" and not role):
                    add("K", extra, ((said, text),), best(at + 1, said[:1], 0))
                add("R", 3 + extra, ((NAMES[BEHIND[role]], text),), best(at + 1, BEHIND[role], 0))
        return min(found, default=(10 ** 6, "", ()))
    return best(0, "", 0)


def with_faults(rows):
    seen, out = set(), []
    for _, role, text in sorted(((n is not None, n or 0), r or " ", t or (" " if t is None else "")) for n, r, t in rows):
        bare = text.strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append((role, text, fault))
    return out


@pytest.fixture(scope="module")
def talks():
    """Made-up conversations: short ones with all faults, and one of many turns that fills several partitions."""
    rng = random.Random(7)
    turn = lambda: (rng.choice([None, *range(9)]), rng.choice(["system", "user", "user", "assistant", "tool", None]), rng.choice(["Yes.", "No", "", None, " \n", "Why? ", "é!"]))
    made = {k: [turn() for _ in range(rng.randint(1, 7))] for k in range(150)}
    made[500] = [(n // 2, rng.choice(["user", "assistant"]), f"{rng.randint(0, 300)}{rng.choice(['.', ''])}") for n in range(400)]
    made[501] = [(0, "user", "Again.")] * 300
    return made


def test_cheapest_repairs(spark, talks):
    turns = spark.createDataFrame([(k, *t, "clash") for k, rows in talks.items() for t in rows] + [(None, 1, "user", "Lost.", "")],
                                  "conv_id long, turn int, role string, text string, audit string").repartition(5)
    audits = turn_repair.audit_conversations(turns)
    found = {r["conv_id"]: r for r in audits.collect()}
    repaired = collections.defaultdict(list)
    for r in turn_repair.repaired_turns(turns, audits).orderBy("conv_id", "place").collect():
        if r["edit"] != "D":
            repaired[r["conv_id"]].append((r["role"], r["text"]))
    assert found.keys() == talks.keys()
    for k, rows in talks.items():
        faulty = with_faults(rows)
        faults = collections.Counter(f for *_, f in faulty)
        numbers = {n for n, *_ in rows if n is not None}
        roles = [r[:1] for r, *_ in faulty]
        got = found[k]
        assert [got[c] for c in ("blank", "duplicate", "truncated")] == [faults[c] for c in ("blank", "duplicate", "truncated")]
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        if len(rows) < 100:
            cost, letters, turns_left = cheapest(tuple(faulty))
            assert (got["cost"], got["audit"], repaired[k]) == (cost, letters, list(turns_left))
    assert found[501]["audit"].count("D") == 299 and found[501]["cost"] == 299 * 4 + 3
    assert [r[0] for r, _ in repaired[500]] == ["u", "a"] * (len(repaired[500]) // 2)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turn_repair.repair_digests(none, none).count() == 0
    one = turn_repair.repair_digests(none, spark.createDataFrame([(3,)], "conv_id long")).first()
    assert (one["cost"], one["audit"], one["repaired_sha256"][:8]) == (0, "", "e3b0c442")


def test_distance_tree_rules_out_no_match():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(900, 5)) * 40 + rng.integers(0, 4, (900, 1)) * 50)
    tree = DistanceTree(vectors[:300], fanout=4, leaf_size=20)
    tree.measure(vectors)
    leaves, scores = tree.leaves_of(vectors), vectors[:50] @ vectors.T
    least, most = np.quantile(scores, 0.95, axis=1), np.quantile(scores, 0.97, axis=1)
    alive = tree.may_hold(vectors[:50], least, most)
    row, column = np.nonzero((scores >= least[:, None]) & (scores <= most[:, None]))
    assert alive[row, leaves[column]].all()
    assert not alive.all()


@pytest.mark.parametrize("cell_rows", [32768, 40])
def test_hard_negatives(spark, cell_rows):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 400)] + rng.normal(size=(400, 8)) * 0.4
    vectors[200:300] = vectors[200]  # a vector that many rows share
    rows = [(i, [float(x) for x in v], int(i) % 4) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1050, [1.0, None] + [0.0] * 6, 1), (1100, [math.nan] * 8, 2), (1150, [0.5] * 8, None), (1200, [0.5] * 3, 3), rows[50], rows[7]]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], "vec_id long, embedding array<double>, label int, score double")
    got = sorted(tuple(r) for r in hard_negatives.mine_hard_negatives(table, sample_size=200, cell_rows=cell_rows).collect())

    whole = {i: (label, [math.floor(256 * x) for x in v] + [0] * (8 - len(v))) for i, v, label in rows
             if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for anchor in (i for i in whole if i % 50 == 0):
        label, vector = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for positive, i, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, -s) for s, n, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
            expected += [(anchor, i, k + 1, n, -positive, s) for k, (n, s) in enumerate(fits)]
    assert got == sorted(expected)
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0


def test_transform_finds_repeated_strings():
    rng = random.Random(2)
    for length in (8, 21, 90):
        shared = [bytes(rng.choices(b"ab ", k=3 * length)) for _ in range(5)]
        texts = [rng.choice(shared)[rng.randint(0, length):] + bytes(rng.choices(b"abc", k=9)) for _ in range(25)]
        data = bytes([BREAK]).join(texts) + bytes([BREAK])
        strings = [data[k:k + length] for k in range(len(data) - length + 1)]
        times, found = collections.Counter(strings), repeated_starts(np.frombuffer(data, np.uint8), length)
        assert all(found[k] == (times[s] > 1) for k, s in enumerate(strings) if BREAK not in s)


@pytest.mark.parametrize("group_bytes", [1 << 21, 500])
def test_repeated_text(spark, group_bytes):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choices("abcdé .\n", k=n))
    passage = prose(150)
    texts = [prose(rng.randint(0, 300)) for _ in range(30)] + [prose(40) + passage[k:] + prose(60) for k in range(0, 90, 7)]
    texts += [texts[3], texts[3], passage * 2, "x" * 9000, "ab" * 80, None, "", "short"]
    docs = spark.createDataFrame([(i, t, b"clash") for i, t in enumerate(texts)] + [(None, texts[5], b"")], "doc_id long, text string, kept binary").repartition(4)
    length = 60
    held = [(i, (t or "").encode()) for i, t in [*enumerate(texts), (None, texts[5])]]
    times = collections.Counter(t[k:k + length] for _, t in held for k in range(len(t) - length + 1))
    found = {r["doc_id"]: tuple(r)[1:] for r in repeated_text.remove_repeats(docs, length, part=20, group_bytes=group_bytes).collect()}
    for i, t in held:
        covered = {k + j for k in range(len(t) - length + 1) if times[t[k:k + length]] > 1 for j in range(length)}
        runs = sum(k - 1 not in covered for k in covered)
        assert found[i] == (len(t), len(covered), runs, bytes(x for k, x in enumerate(t) if k not in covered))
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0
