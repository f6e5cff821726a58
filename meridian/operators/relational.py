"""Generic relational operators expressed with the DataFrame API."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task should hold at most, about, when it groups or joins them.
ROWS_PER_TASK = 1_000_000


def tasks_for(*tables: DataFrame) -> int:
    """The number of tasks to deal the rows of some stored tables to, so that none holds many more than ``ROWS_PER_TASK``.

    It is never below the session's shuffle partitions.  Counting a Parquet table reads only its footers.
    """
    rows = sum(t.count() for t in tables)
    return max(int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def dealt(df: DataFrame, keys: Sequence[str], tasks: int | None) -> DataFrame:
    """Rows equal in ``keys`` together in one of ``tasks`` tasks, so that grouping and joining by them moves no row; as they are without a number."""
    return df.repartition(tasks, *keys) if tasks else df


def dedupe_copies(df: DataFrame, key: Sequence[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Count replayed copies once.

    When rows equal in ``key`` are known to be copies, deduplicating on the key
    shuffles one column instead of all of them; without a key the whole row is
    compared.  ``tasks`` deals the rows to so many tasks.
    """
    return dealt(df, key, tasks).dropDuplicates(list(key)) if key else df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   cols: Sequence[str] | None = None) -> DataFrame:
    """The row with the largest ``order`` tuple per key (W1 as an aggregate).

    ``max_by`` over a struct is a partial aggregate, so a hot key is combined
    map-side instead of being sorted in one task as a row_number window would.
    """
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("_p")).select(*keys, *[F.col(f"_p.{c}").alias(c) for c in cols])


def eq_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition on equal columns where null equals null."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def windows_by_key(windows: DataFrame, keys: Sequence[str], start: str = "start_date",
                   end: str = "end_date") -> DataFrame:
    """Collapse validity windows into one array of (start, end) per key."""
    return (windows.select(*keys, start, end).distinct()
            .groupBy(*keys)
            .agg(F.collect_list(F.struct(F.col(start).alias("s"), F.col(end).alias("e"))).alias("_windows")))


def in_any_window(windows_col: str, d: Column) -> Column:
    """True when ``d`` lies in one of the half-open [s, e) windows (null e = open)."""
    return F.coalesce(
        F.exists(F.col(windows_col), lambda w: (w["s"] <= d) & (w["e"].isNull() | (w["e"] > d))),
        F.lit(False))


def allocate_pro_rata(amounts: DataFrame, lines: DataFrame, key: str, amount: str,
                      weight: str) -> DataFrame:
    """Spread each key's ``amount`` over its lines by ``weight / sum(weight)``.

    Weights are totalled per key with a partial aggregate and joined back, so
    a key holding many lines is split by AQE's skew join rather than sorted in
    one task.  Keys without lines or with a zero weight sum produce no rows.
    Adds ``share`` and ``allocated`` (doubles) to every line.
    """
    totals = lines.groupBy(key).agg(F.sum(F.col(weight).cast("double")).alias("_total"))
    per_key = totals.join(amounts.select(key, F.col(amount).cast("double").alias("_amount")), key)
    out = lines.join(per_key.filter(F.col("_total") != 0), key)
    share = F.col(weight).cast("double") / F.col("_total")
    return (out.withColumn("share", share)
            .withColumn("allocated", F.col("_amount") * F.col("share"))
            .drop("_total", "_amount"))


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 cols: Sequence[str]) -> DataFrame:
    """Carry the last non-null value of each column forward within a key."""
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def date_spine(start: Column, end: Column) -> Column:
    """Array of consecutive dates from start to end inclusive (empty when end < start)."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>"))


def asof_next(left: DataFrame, right: DataFrame, left_date: str, right_date: str, right_key: str,
              max_days: int, by: Sequence[str] = ()) -> DataFrame:
    """Attach to each left row the first right row dated on or after it, within ``max_days``.

    An as-of join without a range join: each left row is expanded into its
    ``max_days + 1`` candidate dates (bounded fan-out), joined on equality
    of the date (and ``by`` keys), and the earliest match (ties by
    ``right_key``) is kept with a partial aggregate.  Left columns must not
    collide with right columns other than ``by``.
    """
    offsets = F.sequence(F.lit(0), F.lit(max_days))
    cand = left.withColumn("_off", F.explode(offsets)).withColumn("_d", F.date_add(F.col(left_date), F.col("_off")))
    r = right.withColumnRenamed(right_date, "_d")
    j = cand.join(r, [*by, "_d"])
    left_cols = [c for c in left.columns]
    right_cols = [c for c in right.columns if c not in by and c != right_date]
    best = F.min_by(F.struct(*[F.col(c) for c in right_cols], F.col("_d").alias(right_date)),
                    F.struct(F.col("_off"), F.col(right_key)))
    return (j.groupBy(*left_cols).agg(best.alias("_m"))
            .select(*left_cols, *[F.col(f"_m.{c}").alias(c) for c in [*right_cols, right_date]]))


def null_aware_anti_join(df: DataFrame, other: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Rows of ``df`` whose value is NOT IN ``other``'s column, with SQL's null semantics.

    A null on the right makes NOT IN unknown for every row, so nothing is
    returned; a null on the left is kept only if the right side is empty.  ``left_anti`` alone keeps
    both, which is why the null test is explicit.  The right side is reduced
    to its distinct values plus one null flag before the join.
    """
    if not other.limit(1).count():
        return df  # nothing is IN an empty set, not even null
    has_null = other.filter(F.col(right_col).isNull()).limit(1).count() > 0
    if has_null:
        return df.limit(0)
    values = other.select(F.col(right_col).alias("_v")).distinct()
    return df.filter(F.col(left_col).isNotNull()).join(values, F.col(left_col) == F.col("_v"), "left_anti")


def value_periods_back(df: DataFrame, keys: Sequence[str], period_index: str, value: str, n: int,
                       alias: str | None = None) -> DataFrame:
    """Attach ``value`` from exactly ``n`` periods earlier; a gap gives null (not the previous row).

    ``period_index`` must be consecutive integers per period (e.g. year * 12
    + month).  A range frame of exactly [-n, -n] replaces a self-join.
    """
    w = Window.partitionBy(*keys).orderBy(period_index).rangeBetween(-n, -n)
    return df.withColumn(alias or f"{value}_{n}_back", F.max(value).over(w))


def ordered_string_agg(df: DataFrame, keys: Sequence[str], value: str, order: str, sep: str = ", ",
                       distinct: bool = False, alias: str | None = None) -> DataFrame:
    """``listagg(value, sep) WITHIN GROUP (ORDER BY order)`` per key.

    The list is built from (order, value) structs and sorted, so the result
    does not depend on task order.  Use only where the group is bounded (a
    player's products, an order's items).
    """
    pairs = F.collect_set if distinct else F.collect_list
    agg = df.groupBy(*keys).agg(F.array_sort(pairs(F.struct(F.col(order).alias("o"), F.col(value).alias("v")))).alias("_p"))
    vals = F.transform(F.col("_p"), lambda s: s["v"].cast("string"))
    if distinct:
        vals = F.array_distinct(vals)
    return agg.select(*keys, F.array_join(vals, sep).alias(alias or f"{value}_list"))


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name (absent columns null) and drop identical rows."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct()


def non_null_mean(cols: Sequence[str]) -> Column:
    """Mean across columns of one row, ignoring nulls; null when all are null."""
    arr = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def sort_by_labels(df: DataFrame, label: str, order: Sequence[str]) -> DataFrame:
    """Order rows by a label's declared position (unknown labels last), then by the label."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), F.col(label))
    return df.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)), F.col(label))


def occurrence_number(df: DataFrame, group: Sequence[str], order: Sequence[str], alias: str = "occurrence",
                      num_partitions: int | None = None) -> DataFrame:
    """``row_number() over (partition by group order by order)`` without sorting a hot group in one task.

    Rows are range-partitioned on (group, order), so a group holding a large
    share of rows spreads over many tasks in order.  Each task numbers its
    piece of a group locally; the piece sizes (one row per group and task)
    give each piece's offset by a running sum.  ``order`` must make rows
    unique within a group.  The range-partitioned rows are checkpointed so
    both uses read the same placement.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (df.repartitionByRange(n, *group, *order).withColumn("_piece", F.spark_partition_id())
              .checkpoint(eager=True))
    local = placed.withColumn("_local", F.row_number().over(Window.partitionBy("_piece", *group).orderBy(*order)))
    sizes = placed.groupBy(*group, "_piece").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (local.join(offsets, [*group, "_piece"])
            .withColumn(alias, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_piece", "_local", "_offset"))


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_date: str, right_date: str,
              least: int, most: int) -> DataFrame:
    """Join rows that are equal in ``keys`` and whose left date lies ``least`` to ``most`` days after the right one.

    Time is cut into buckets as wide as the band, so a right row's band lies in
    two of them at most; it is sent to these, and a left row to its own.  A key
    that recurs over years then only meets rows of about the same time.  Other
    columns must have different names on the two sides.
    """
    width = most - least + 1
    bucket = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / width)
    near = F.array_distinct(F.array(*[bucket(F.date_add(F.col(right_date), d)) for d in (least, most)]))
    pairs = left.withColumn("_bucket", bucket(F.col(left_date))).join(right.withColumn("_bucket", F.explode(near)), [*keys, "_bucket"])
    return pairs.filter(F.datediff(left_date, right_date).between(least, most)).drop("_bucket")


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str, gap_days: int = 1) -> DataFrame:
    """One row for each stretch of time that a key's intervals cover: ``(*keys, start, end)``.

    An interval continues a stretch when it starts less than ``gap_days`` days
    after the latest end before it.  A null end is open and takes in all that
    follows.  A key's intervals are sorted in one task.
    """
    far = F.lit("9999-12-31").cast("date")
    by_start = Window.partitionBy(*keys).orderBy(start, F.coalesce(F.col(end), far))
    latest = F.max(F.coalesce(F.col(end), far)).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = latest.isNull() | (F.datediff(start, latest) >= gap_days)
    numbered = (df.select(*keys, start, end).withColumn("_fresh", fresh.cast("int"))
                .withColumn("_stretch", F.sum("_fresh").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    last = F.max(F.coalesce(F.col(end), far))
    return (numbered.groupBy(*keys, "_stretch").agg(F.min(start).alias(start), F.when(last < far, last).alias(end)).drop("_stretch"))


def split_to_the_cent(df: DataFrame, keys: Sequence[str], total: str, weight: str, tie: str, alias: str) -> DataFrame:
    """Split each key's ``total`` over its rows by ``weight``, in whole cents that add up to it exactly.

    Each part is cut towards zero; the missing cents go one by one to the
    parts that lost most, ties to the smaller ``tie``.  Rows whose weight isn't
    above zero get nothing, and so do all rows of a key without such a weight.
    ``total`` is the same on all rows of a key.  Works in whole numbers, so
    nothing is lost to rounding.
    """
    cents = lambda c: (F.col(c) * 100).cast("decimal(19,0)")
    whole, used = F.abs(cents(total)), F.greatest(cents(weight), F.lit(0).cast("decimal(19,0)"))
    group = Window.partitionBy(*keys)
    shares = df.withColumn("_used", used).withColumn("_all", F.sum("_used").over(group).cast("decimal(19,0)"))
    shares = (shares.withColumn("_product", (whole * F.col("_used")).cast("decimal(38,0)"))
              .withColumn("_lost", F.when(F.col("_all") > 0, F.col("_product") % F.col("_all")).otherwise(0))
              .withColumn("_part", F.when(F.col("_all") > 0, F.expr("_product div _all")).otherwise(0)))
    missing = F.when(F.col("_all") > 0, whole - F.sum("_part").over(group)).otherwise(0)
    rank = F.row_number().over(group.orderBy(F.desc("_lost"), tie))
    shares = shares.withColumn("_missing", missing).withColumn("_rank", rank)
    part = (F.col("_part") + (F.col("_rank") <= F.col("_missing")).cast("int")) * F.signum(F.col(total)).cast("int")
    return shares.withColumn(alias, (part.cast("decimal(20,0)") / 100).cast("decimal(18,2)")).drop("_used", "_all", "_product", "_lost", "_part", "_missing", "_rank")


#: Pieces of time are 1, 16, 256, 4,096 and 65,536 days long.
PIECE_BITS = (0, 4, 8, 12, 16)


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def _pieces_of(start: Column, end: Column) -> Column:
    """The fewest aligned pieces that make up the days ``start`` to ``end`` - 1, as (bits, number) structs."""
    up = lambda day, bits: F.shiftright(day + ((1 << bits) - 1), bits)
    down = lambda day, bits: F.shiftright(day, bits)
    run = lambda a, b: F.when(a < b, F.sequence(a, b - 1)).otherwise(F.array().cast("array<int>"))
    parts = []
    for bits, longer in zip(PIECE_BITS, [*PIECE_BITS[1:], None]):
        first, last = up(start, bits), down(end, bits)
        if longer is None:
            numbers = run(first, last)
        else:
            a, b = F.shiftleft(up(start, longer), longer - bits), F.shiftleft(down(end, longer), longer - bits)
            numbers = F.when(a < b, F.concat(run(first, a), run(b, last))).otherwise(run(first, last))
        parts.append(F.struct(F.lit(bits).alias("bits"), numbers.alias("numbers")))
    pieces = lambda part: F.transform(part["numbers"], lambda n: F.struct(part["bits"].alias("bits"), n.alias("number")))
    return F.flatten(F.transform(F.array(*parts), pieces))


def interval_join(df: DataFrame, ranges: DataFrame, keys: Sequence[str], at: str, start: str = "start_date",
                  end: str = "end_date") -> DataFrame:
    """Join each row to all ranges of its key that contain its date ``at``; a range ends before ``end``, or never if null.

    Every range is cut into pieces whose lengths are powers of two, and every
    date lies in one piece of each length, so that containment becomes equality
    of pieces.  A key with very many ranges is spread over tasks like any other
    join key.  Each pair comes once, repeated rows and ranges as often as they
    are there.  Other columns must have different names on the two sides.
    """
    far = F.lit("9999-12-31").cast("date")
    cut = (ranges.filter(F.col(start).isNotNull())
           .withColumn("_piece", F.explode(_pieces_of(_day_number(F.col(start)), _day_number(F.coalesce(F.col(end), far))))))
    number = _day_number(F.col(at))
    own = F.array(*[F.struct(F.lit(bits).alias("bits"), F.shiftright(number, bits).alias("number")) for bits in PIECE_BITS])
    placed = df.filter(F.col(at).isNotNull()).withColumn("_piece", F.explode(own))
    by_piece = lambda x: x.select("*", F.col("_piece.bits").alias("_bits"), F.col("_piece.number").alias("_number")).drop("_piece")
    return by_piece(placed).join(by_piece(cut), [*keys, "_bits", "_number"]).drop("_bits", "_number")


def within_intervals(df: DataFrame, ranges: DataFrame, keys: Sequence[str], at: str, start: str = "start_date",
                     end: str = "end_date", inside: bool = True) -> DataFrame:
    """The rows whose date lies in some range of their key or, if not ``inside``, in none.

    Only the distinct dates of each key meet the ranges, however many rows share them.
    """
    dates = df.select(*keys, at).distinct()
    covered = interval_join(dates, ranges.select(*keys, start, end).distinct(), keys, at, start, end).select(*keys, at).distinct()
    return df.join(covered, [*keys, at], "left_semi" if inside else "left_anti")
