"""meridian: finance and product analytics as Spark DataFrame jobs.

Every analytical operator is a function from DataFrames (plus plain Python
parameters) to a DataFrame, written with native Spark expressions so that
Catalyst plans, prunes and pushes down the work.  Modules:

* ``meridian.sources``   - reading tables with declared schemas, writing
  laid-out tables, fingerprints, frozen snapshots, ledger merges.
* ``meridian.functions`` - Column helpers: local dates, money, reference keys.
* ``meridian.operators`` - relational building blocks (interval joins,
  tiered matching, forward fill, pro-rata allocation ...).
* ``meridian.plans``     - the analytical jobs: bank reconciliation, revenue
  accrual, collections, gaming activity, subscriptions, change history,
  operations and metadata reports.
* ``meridian.streaming`` - the continuously maintained game statistics.
"""

__version__ = "0.1.0"
