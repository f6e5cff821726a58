"""Online gaming: player calendar, daily facts per player and day, and KPIs.

A player is (market, player_id); days are local to the market.  The dense
player-by-day table grows with players x days (billions of rows at full
scale), so it is only materialized where it is the product (the calendar
and the fact table).  It is built without shuffling calendar rows for the
join: each day with facts also stands for the empty days up to the player's
next one, and these days are filled in after the join to the players.  KPI reports never expand the
calendar: they aggregate the sparse facts restricted to each player's
calendar bounds, and take the set of reporting days from a per-market spine.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.dates import (DEFAULT_MARKET_ZONES, as_date, local_date, lookup, month_start,
                                      week_start)
from meridian.functions.money import MONEY, zero, ratio, z, zsum
from meridian.operators.relational import date_spine, dealt, dedupe_copies, tasks_for
from meridian.sources.part_store import around_days, read_parts, refresh_changed
from meridian.sources.tables import load
from meridian.sources.writers import gather_stretches

START = "2023-01-01"
AS_OF = "2024-12-31"
GAME_TYPES = ("sportsbook", "casino", "poker", "bingo", "virtual_sports")
COUNTED_OUTCOMES = ("won", "lost", "push")
# Local units per reporting unit, by market; markets without a rate are not converted.
DEFAULT_RATES: dict[int, float] = {5: 3900.0, 6: 3.75}

GAME_METRICS = ("bets", "handle", "bonus_handle", "wins", "adjustments", "ggr")
CASH_METRICS = ("deposits", "deposit_amount", "withdrawals", "withdrawal_amount", "corrections")
COUNT_METRICS = ("deposits", "withdrawals", "bets")


def _zones(zones):
    return zones if zones is not None else DEFAULT_MARKET_ZONES


# ---------------------------------------------------------------- players and calendar


def calendar_bounds(players: DataFrame, zones: Mapping[int, str] | None = None, start=START,
                    as_of=AS_OF) -> DataFrame:
    """Non-internal players with their calendar range [from_day, to_day] and local dates."""
    zs = _zones(zones)
    signup = local_date(F.col("signup_at"), F.col("market"), zs)
    return (players.filter(~F.col("internal"))
            .select("player_id", "market", "status", "vip_level",
                    signup.alias("signup_day"),
                    local_date(F.col("verified_at"), F.col("market"), zs).alias("verified_date"),
                    local_date(F.col("first_deposit_at"), F.col("market"), zs).alias("ftd_day"))
            .withColumn("from_day", F.greatest(F.date_sub("signup_day", 1), as_date(start)))
            .withColumn("to_day", as_date(as_of)))


def player_calendar(players: DataFrame, zones: Mapping[int, str] | None = None, start=START,
                    as_of=AS_OF) -> DataFrame:
    """One row per non-internal player per local day from the day before signup through ``as_of``.

    The range is bounded below by ``start``.  Rows come together by day for a
    table partitioned by it, and are spread over their days only then.
    """
    b = calendar_bounds(players, zones, start, as_of)
    return gather_stretches(b, F.col("from_day"), F.col("to_day"), ["market", "player_id"], start, as_of).select(
        "player_id", "market", "day", "status", "verified_date", "vip_level")


def market_day_spine(players: DataFrame, zones=None, start=START, as_of=AS_OF) -> DataFrame:
    """Every (market, day) covered by some player's calendar: from the market's earliest start."""
    b = calendar_bounds(players, zones, start, as_of)
    return (b.groupBy("market").agg(F.min("from_day").alias("from_day"), F.max("to_day").alias("to_day"))
            .select("market", F.explode(date_spine(F.col("from_day"), F.col("to_day"))).alias("day")))


def daily_acquisition(players: DataFrame, zones: Mapping[int, str] | None = None) -> DataFrame:
    """Registrations (all, active, verified) on the signup day and first deposits on their own day."""
    zs = _zones(zones)
    p = players.filter(~F.col("internal"))
    signups = p.select("market", local_date(F.col("signup_at"), F.col("market"), zs).alias("day"),
                       F.lit(1).alias("r"), (F.col("status") == "active").cast("int").alias("a"),
                       F.col("verified_at").isNotNull().cast("int").alias("v"), F.lit(0).alias("f"))
    ftd = (p.filter(F.col("first_deposit_at").isNotNull())
           .select("market", local_date(F.col("first_deposit_at"), F.col("market"), zs).alias("day"),
                   F.lit(0).alias("r"), F.lit(0).alias("a"), F.lit(0).alias("v"), F.lit(1).alias("f")))
    out = signups.unionByName(ftd).groupBy("market", "day").agg(
        F.sum("r").cast("long").alias("registrations"), F.sum("a").cast("long").alias("active_registrations"),
        F.sum("v").cast("long").alias("verified_registrations"), F.sum("f").cast("long").alias("first_deposits"))
    return out.filter((F.col("registrations") > 0) | (F.col("first_deposits") > 0))


def conversion_funnel(players: DataFrame, zones=None) -> DataFrame:
    """Verification and first-deposit conversion of registrations per market and signup month."""
    zs = _zones(zones)
    p = (players.filter(~F.col("internal"))
         .withColumn("month", month_start(local_date(F.col("signup_at"), F.col("market"), zs))))
    out = p.groupBy("market", "month").agg(
        F.count("*").alias("registered"), F.count("verified_at").alias("verified"),
        F.count("first_deposit_at").alias("depositors"))
    return out.select("market", "month", "registered", "verified", "depositors",
                      ratio(F.col("verified"), F.col("registered")).alias("verified_rate"),
                      ratio(F.col("depositors"), F.col("registered")).alias("ftd_rate"),
                      ratio(F.col("depositors"), F.col("verified")).alias("ftd_of_verified"))


def player_tiers(players: DataFrame, as_of=AS_OF, change_date="2024-01-01",
                 launches: Mapping[int, str] | None = None, default_launch="2019-01-01",
                 old_threshold: int = 8, new_threshold: int = 5, cap: int = 10) -> DataFrame:
    """Capped loyalty level, VIP status under the threshold in force on ``as_of``, days since launch."""
    p = players.filter(~F.col("internal"))
    capped = F.when(F.col("vip_level").isNotNull(), F.least(F.col("vip_level"), F.lit(cap)))
    threshold = old_threshold if str(as_of) < str(change_date) else new_threshold
    vip = F.coalesce(capped >= threshold, F.lit(False))
    launch = F.coalesce(F.to_date(lookup(launches or {}, F.col("market"))), as_date(default_launch))
    return p.select("player_id", "market", capped.alias("capped_level"), vip.alias("vip"),
                    F.when(vip, "VIP").otherwise("Standard").alias("vip_class"),
                    (F.datediff(as_date(as_of), launch) + 1).alias("days_since_launch"))


# ---------------------------------------------------------------- daily facts


def counted_rounds(rounds: DataFrame, zones=None, dedupe: bool = True, tasks: int | None = None) -> DataFrame:
    """Settled rounds (won, lost, push) with their local play day.

    Copies are identical rows, so the outcome filter runs before copy
    removal: it is pushed into the Parquet scan and the dedupe shuffle only
    carries settled rounds.
    """
    r = rounds.filter(F.col("outcome").isin(*COUNTED_OUTCOMES))
    r = dedupe_copies(r, ["round_id"], tasks) if dedupe else r
    return r.withColumn("day", local_date(F.col("played_at"), F.col("market"), _zones(zones)))


def daily_game_stats(rounds: DataFrame, zones: Mapping[int, str] | None = None, tasks: int | None = None) -> DataFrame:
    """Bets, handle, wins, adjustments and GGR per player, local day and game type.

    Replayed copies are dropped first (a shuffle on round_id, which spreads
    evenly even when one player dominates); the grouping then combines each
    task's rows map-side before its own shuffle.  A push returns the stake.
    Large tables are dealt to ``tasks`` tasks, by player and day for the grouping.
    """
    r = counted_rounds(rounds, zones, tasks=tasks)
    r = dealt(r.select("market", "player_id", "day", "game_type", "outcome", "stake", "bonus_stake", "win", "adjustment"), ["market", "player_id", "day"], tasks)
    win = F.coalesce(F.col("win"), F.when(F.col("outcome") == "push", F.col("stake")), zero())
    out = r.groupBy("market", "player_id", "day", "game_type").agg(
        F.count("*").alias("bets"), zsum(F.col("stake")).alias("handle"),
        zsum(F.col("bonus_stake")).alias("bonus_handle"), zsum(win).alias("wins"),
        zsum(F.col("adjustment")).alias("adjustments"))
    return out.select("market", "player_id", "day", "game_type", "bets", "handle", "bonus_handle",
                      (F.col("handle") - F.col("bonus_handle")).cast(MONEY).alias("real_handle"), "wins",
                      "adjustments",
                      (F.col("handle") - F.col("wins") + F.col("adjustments")).cast(MONEY).alias("ggr"))


def refresh_daily_game_stats(rounds: DataFrame, path: str, zones: Mapping[int, str] | None = None) -> list:
    """Rebuild the stored statistics of the local days whose rounds have changed, late ones included; returns these days."""
    build = lambda rows: daily_game_stats(rows, zones).withColumn("part", F.col("day"))
    return refresh_changed(rounds, local_date(F.col("played_at"), F.col("market"), _zones(zones)), path, build,
                           prune=around_days("played_at"), spread_by=["market", "player_id"])


def stored_daily_game_stats(spark: SparkSession, path: str) -> DataFrame:
    return read_parts(spark, path).drop("part")


def daily_cash_flow(wallet: DataFrame, zones: Mapping[int, str] | None = None, tasks: int | None = None) -> DataFrame:
    """Approved deposits, withdrawals and signed corrections per player and local day.

    Bank-transfer deposits are dated by their request, everything else by
    processing; rows without that timestamp are left out.
    """
    w = dedupe_copies(wallet.filter(F.lower(F.trim(F.col("status"))) == "approved"), ["txn_id"], tasks)
    dating = F.when((F.col("type") == "deposit") & (F.col("method") == "bank_transfer"),
                    F.col("requested_at")).otherwise(F.col("processed_at"))
    w = w.select("market", "player_id", "type", "amount", local_date(dating, F.col("market"), _zones(zones)).alias("day")).filter(F.col("day").isNotNull())
    w, t = dealt(w, ["market", "player_id", "day"], tasks), F.col("type")
    return w.groupBy("market", "player_id", "day").agg(
        F.count(F.when(t == "deposit", True)).alias("deposits"),
        zsum(F.when(t == "deposit", F.col("amount"))).alias("deposit_amount"),
        F.count(F.when(t == "withdrawal", True)).alias("withdrawals"),
        zsum(F.when(t == "withdrawal", F.col("amount"))).alias("withdrawal_amount"),
        zsum(F.when(t == "correction", F.col("amount"))).alias("corrections"))


def daily_facts(cash: DataFrame, games: DataFrame, tasks: int | None = None) -> DataFrame:
    """Cash flow and game statistics (summed over game types) per player and day, zero-filled.

    With ``tasks``, all days of a player are in one of so many tasks, ready to be joined to the players.
    """
    zero_cash = {c: (F.lit(0).cast("long") if c in COUNT_METRICS else zero()) for c in CASH_METRICS}
    zero_game = {c: (F.lit(0).cast("long") if c in COUNT_METRICS else zero()) for c in GAME_METRICS}
    keys = ["market", "player_id", "day"]
    c = cash.select(*keys, *CASH_METRICS).withColumns(zero_game)
    g = games.select(*keys, *GAME_METRICS).withColumns(zero_cash)
    metrics = [*CASH_METRICS, *GAME_METRICS]
    return dealt(c.unionByName(g), ["market", "player_id"], tasks).groupBy(*keys).agg(
        *[(F.sum(m).cast("long") if m in COUNT_METRICS else zsum(F.col(m))).alias(m) for m in metrics])


def _fact_columns(m) -> list[Column]:
    """Output metric columns from an accessor ``m(name)`` that may return null (read as zero)."""
    cols = []
    for c in CASH_METRICS + GAME_METRICS:
        v = m(c)
        cols.append((F.coalesce(v, F.lit(0)).cast("long") if c in COUNT_METRICS else z(v).cast(MONEY)).alias(c))
    ngr = (z(m("ggr")) - z(m("bonus_handle"))).cast(MONEY).alias("ngr")
    net = (z(m("deposit_amount")) - z(m("withdrawal_amount"))).cast(MONEY).alias("net_deposits")
    return cols + [ngr, net]


FACT_COLUMNS = ("player_id", "market", "day", *CASH_METRICS, *GAME_METRICS, "ngr", "net_deposits", "ftd")


def player_day_fact(players: DataFrame, facts: DataFrame, zones=None, start=START, as_of=AS_OF,
                    tasks: int | None = None) -> DataFrame:
    """Dense player-by-day fact table: every calendar row with its facts, zeros where none.

    ``facts`` has at most one row per player and day.  Each covers the days up
    to the player's next one, and the first also those before it; a player
    without facts has one stretch of empty days.  The stretches are joined to
    the players and brought together by day, and only then spread over their
    days, so calendar rows never cross the network.  Activity outside a player's calendar is dropped.
    More ``tasks`` than shuffle partitions share the rows of a day on large tables.
    """
    metrics = [*CASH_METRICS, *GAME_METRICS]
    # At most one row per player and day: a window holds no more rows than there are days.
    by_day = Window.partitionBy("market", "player_id").orderBy("day")
    stretches = facts.select("market", "player_id", F.col("day").alias("_day"), F.lead("day").over(by_day).alias("_next"),
                             F.lag("day").over(by_day).isNull().alias("_first"), *metrics)
    j = calendar_bounds(players, zones, start, as_of).join(stretches, ["market", "player_id"], "left")
    since = F.when(F.coalesce(F.col("_first"), F.lit(True)), F.col("from_day")).otherwise(F.greatest("_day", "from_day"))
    until = F.least(F.date_sub("_next", 1), F.col("to_day"))  # least skips a missing next day
    # Money is worked out once for each stretch, not for each of its days.
    ready = j.select("market", "player_id", "from_day", "to_day", "ftd_day", "_day", "_next", "_first", *_fact_columns(F.col))
    cal = gather_stretches(ready, since, until, ["market", "player_id"], start, as_of, tasks)
    played = F.col("day") == F.col("_day")
    empty = lambda c: F.lit(0).cast("long") if c in COUNT_METRICS else zero()
    return cal.select("player_id", "market", "day", *[F.when(played, F.col(c)).otherwise(empty(c)).alias(c) for c in (*metrics, "ngr", "net_deposits")],
                      F.coalesce((F.col("ftd_day") == F.col("day")).cast("int"), F.lit(0)).alias("ftd"))


def calendar_facts(players: DataFrame, facts: DataFrame, zones=None, start=START, as_of=AS_OF) -> DataFrame:
    """The non-zero rows of player_day_fact: facts restricted to calendar players and days."""
    b = calendar_bounds(players, zones, start, as_of).select("market", "player_id", "from_day", "to_day", "ftd_day")
    j = facts.join(b, ["market", "player_id"]).filter(F.col("day").between(F.col("from_day"), F.col("to_day")))
    return j.select("player_id", "market", "day", *_fact_columns(lambda c: F.col(c)),
                    F.coalesce((F.col("ftd_day") == F.col("day")).cast("int"), F.lit(0)).alias("ftd"))


# ---------------------------------------------------------------- KPI reports


def convert(amount: Column, market: Column, rates: Mapping[int, float] | None) -> Column:
    """Amount in the reporting currency: divided by the market's rate, unchanged without one."""
    rate = F.coalesce(lookup(rates if rates is not None else DEFAULT_RATES, market).cast("double"), F.lit(1.0))
    return amount.cast("double") / rate


def convert_currency(games: DataFrame, rates: Mapping[int, float] | None = None) -> DataFrame:
    """Monthly game amounts per market in the reporting currency; counts are never converted."""
    g = games.withColumn("month", month_start(F.col("day")))
    return g.groupBy("market", "month").agg(
        F.sum("bets").cast("long").alias("bets"),
        *[F.sum(convert(F.col(c), F.col("market"), rates)).alias(c) for c in ("handle", "wins", "ggr")])


def per_player_then_grain(df: DataFrame, keys, sums: dict, flags: dict) -> DataFrame:
    """Sums and distinct-player counts per grain without expanding rows per distinct aggregate.

    Rows are first combined per (grain, player) - sums, and a 0/1 flag per
    condition - then per grain, where a distinct count is the sum of flags.
    Both steps are partial aggregates; no ``Expand`` multiplies the shuffle.
    """
    per = df.groupBy(*keys, "player_id").agg(
        *[F.sum(c).alias(n) for n, c in sums.items()],
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in flags.items()])
    return per.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in sums],
                                  *[F.sum(n).cast("long").alias(n) for n in flags])


def _spine_grain(spine: DataFrame, grain: str) -> DataFrame:
    col = {"day": F.col("day"), "month": month_start(F.col("day")), "week": week_start(F.col("day"))}[grain]
    return spine.select("market", col.alias(grain)).distinct()


def gaming_kpis(sparse: DataFrame, spine: DataFrame) -> DataFrame:
    """Monthly sums and ratios per market over the player-day facts."""
    sums = ("bets", "handle", "bonus_handle", "wins", "ggr", "ngr", "deposit_amount")
    f = sparse.withColumn("month", month_start(F.col("day")))
    agg = per_player_then_grain(f, ["market", "month"], {c: F.col(c) for c in sums}, {"bettors": F.col("bets") > 0})
    j = _spine_grain(spine, "month").join(agg, ["market", "month"], "left")
    filled = [(F.coalesce(F.col(c), F.lit(0)).cast("long") if c in ("bets", "bettors")
               else z(F.col(c)).cast(MONEY)).alias(c) for c in (*sums, "bettors")]
    j = j.select("market", "month", *filled)
    c = F.col
    return j.select("market", "month", "bets", "handle", "bonus_handle", "wins", "ggr", "ngr", "deposit_amount",
                    "bettors", ratio(c("wins"), c("handle")).alias("rtp"), ratio(c("ggr"), c("handle")).alias("hold"),
                    ratio(c("bonus_handle"), c("ggr")).alias("reinvestment"),
                    ratio(c("ggr"), c("bettors")).alias("revenue_per_bettor"),
                    ratio(c("handle"), c("bets")).alias("mean_bet"),
                    ratio(c("handle"), c("deposit_amount")).alias("handle_per_deposit"))


def bonus_budget(kpis: DataFrame, target: float = 0.25, low: int = 5, high: int = 100) -> DataFrame:
    """floor((target - reinvestment) x GGR), clamped to [low, high]; null without reinvestment."""
    raw = F.floor((F.lit(target) - F.col("reinvestment")) * F.col("ggr").cast("double")).cast("long")
    budget = F.when(raw.isNull(), F.lit(None).cast("long")).when(raw > high, F.lit(high)).when(
        raw < low, F.lit(low)).otherwise(raw)
    return kpis.select("market", "month", "ggr", "reinvestment", budget.cast("long").alias("budget"))


def active_users(cash: DataFrame, games: DataFrame, players: DataFrame, spine: DataFrame,
                 zones=None, start=START, as_of=AS_OF, tasks: int | None = None) -> DataFrame:
    """Distinct depositors, withdrawers, bettors and active players per month; player-days per game type.

    Cash and games are stacked as they are and counted together, so both are read once.
    Large tables are dealt to ``tasks`` tasks by player.
    """
    keys, no, none = ["market", "player_id", "day"], F.lit(False), F.lit(None).cast("string")
    rows = (cash.select(*keys, (F.col("deposits") > 0).alias("d"), (F.col("withdrawals") > 0).alias("w"), no.alias("b"), none.alias("game_type"))
            .unionByName(games.select(*keys, no.alias("d"), no.alias("w"), (F.col("bets") > 0).alias("b"), "game_type")))
    bounds = calendar_bounds(players, zones, start, as_of).select("market", "player_id", "from_day", "to_day")
    inside = (dealt(rows, ["market", "player_id"], tasks).join(bounds, ["market", "player_id"]).filter(F.col("day").between(F.col("from_day"), F.col("to_day")))
              .withColumn("month", month_start(F.col("day"))))
    days = {f"{t}_days": F.when(F.col("game_type") == t, 1).otherwise(0) for t in GAME_TYPES}
    people = {"depositors": F.col("d"), "withdrawers": F.col("w"), "bettors": F.col("b"), "active": F.col("d") | F.col("b")}
    counts = per_player_then_grain(inside, ["market", "month"], days, people)
    j = _spine_grain(spine, "month").join(counts, ["market", "month"], "left")
    return j.select("market", "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (*people, *days)])


def unplayed_deposits(cash: DataFrame, games: DataFrame, least_turnover: float = 1.0, least_returned: float = 0.5) -> DataFrame:
    """Players who took much of their deposits out again without having staked them, a sign of money laundering.

    ``turnover`` is the player's own money staked per unit deposited and
    ``returned`` the share of deposits that was withdrawn.  Listed are players
    with ``returned`` of at least ``least_returned`` and ``turnover`` below
    ``least_turnover``.  Both inputs hold days of (market, player_id); stored in
    buckets of these, they are grouped and joined without a shuffle.
    """
    keys = ["market", "player_id"]
    money = cash.groupBy(*keys).agg(zsum(F.col("deposit_amount")).alias("deposited"), zsum(F.col("withdrawal_amount")).alias("withdrawn"),
                                    F.min(F.when(F.col("deposits") > 0, F.col("day"))).alias("first_deposit"))
    staked = games.groupBy(*keys).agg(zsum(F.col("real_handle")).alias("staked"))
    j = money.filter(F.col("deposited") > 0).join(staked, keys, "left").withColumn("staked", z(F.col("staked")).cast(MONEY))
    return (j.select(*keys, "first_deposit", "deposited", "withdrawn", "staked", ratio(F.col("staked"), F.col("deposited")).alias("turnover"),
                     ratio(F.col("withdrawn"), F.col("deposited")).alias("returned"))
            .filter((F.col("returned") >= least_returned) & (F.col("turnover") < least_turnover)))


KPI_NAMES = ("handle", "ggr", "ngr", "deposits", "bettors", "registrations", "hold")


def selected_kpi(sparse: DataFrame, players: DataFrame, spine: DataFrame, kpi: str,
                 rates: Mapping[int, float] | None = None, zones=None) -> DataFrame:
    """One KPI, chosen by name, per market and calendar day."""
    if kpi not in KPI_NAMES:
        raise ValueError(f"unknown kpi {kpi!r}; expected one of {KPI_NAMES}")
    days = _spine_grain(spine, "day")
    if kpi == "registrations":
        zs = _zones(zones)
        values = (players.filter(~F.col("internal"))
                  .groupBy("market", local_date(F.col("signup_at"), F.col("market"), zs).alias("day"))
                  .agg(F.count("*").cast("double").alias("value")))
    else:
        source = {"deposits": "deposit_amount"}.get(kpi, kpi)
        if kpi in ("handle", "ggr", "ngr", "deposits"):
            agg = F.sum(convert(F.col(source), F.col("market"), rates))
        else:
            agg = ratio(F.sum("ggr"), F.sum("handle"))
        if kpi == "bettors":
            values = per_player_then_grain(sparse, ["market", "day"], {}, {"value": F.col("bets") > 0}).select(
                "market", "day", F.col("value").cast("double").alias("value"))
        else:
            values = sparse.groupBy("market", "day").agg(agg.alias("value"))
    j = days.join(values, ["market", "day"], "left")
    value = F.col("value") if kpi == "hold" else F.coalesce(F.col("value"), F.lit(0.0))
    return j.select("market", "day", F.lit(kpi).alias("kpi"), value.cast("double").alias("value"))


def period_over_period(sparse: DataFrame, spine: DataFrame, as_of=AS_OF, flag_date="2024-07-04") -> DataFrame:
    """Weekly handle, GGR and bettors per market; the last two complete weeks labeled."""
    f = sparse.withColumn("week", week_start(F.col("day")))
    agg = per_player_then_grain(f, ["market", "week"], {"handle": F.col("handle"), "ggr": F.col("ggr")},
                                {"bettors": F.col("bets") > 0})
    current = week_start(F.date_sub(as_date(as_of), 7))
    j = _spine_grain(spine, "week").join(agg, ["market", "week"], "left")
    label = (F.when(F.col("week") == current, "current")
             .when(F.col("week") == F.date_sub(current, 7), "previous"))
    return j.select("market", "week", z(F.col("handle")).cast(MONEY).alias("handle"),
                    z(F.col("ggr")).cast(MONEY).alias("ggr"),
                    F.coalesce(F.col("bettors"), F.lit(0)).cast("long").alias("bettors"), label.alias("label"),
                    (F.col("week") == week_start(as_date(flag_date))).alias("flag"))


def promotion_comparison(sparse: DataFrame, spine: DataFrame, before=("2024-05-01", "2024-05-31"),
                         during=("2024-05-15", "2024-06-30")) -> DataFrame:
    """Days labeled before / during a promotion (the earlier range wins) with their activity."""
    d = F.col("day")
    in_before = d.between(as_date(before[0]), as_date(before[1]))
    in_during = d.between(as_date(during[0]), as_date(during[1]))
    days = _spine_grain(spine, "day").filter(in_before | in_during)
    agg = per_player_then_grain(sparse.filter(in_before | in_during), ["market", "day"],
                                {"handle": F.col("handle"), "ggr": F.col("ggr")}, {"bettors": F.col("bets") > 0})
    j = days.join(agg, ["market", "day"], "left")
    period = F.when(in_before, "before").otherwise("during")
    first = F.when(in_before, as_date(before[0])).otherwise(as_date(during[0]))
    return j.select("market", "day", period.alias("period"), (F.datediff(d, first) + 1).alias("day_number"),
                    z(F.col("handle")).cast(MONEY).alias("handle"), z(F.col("ggr")).cast(MONEY).alias("ggr"),
                    F.coalesce(F.col("bettors"), F.lit(0)).cast("long").alias("bettors"))


def poker_kpis(games: DataFrame) -> DataFrame:
    """Distinct players, buy-ins, wins and revenue of poker per market and month."""
    p = games.filter(F.col("game_type") == "poker").withColumn("month", month_start(F.col("day")))
    out = per_player_then_grain(p, ["market", "month"],
                                {"buy_ins": F.col("handle"), "wins": F.col("wins"), "adjustments": F.col("adjustments")},
                                {"players": F.lit(True)}).select(
        "market", "month", "players", *[z(F.col(c)).cast(MONEY).alias(c) for c in ("buy_ins", "wins", "adjustments")])
    revenue = (F.col("buy_ins") - F.col("wins") + F.col("adjustments")).cast(MONEY)
    return out.select("market", "month", "players", "buy_ins", "wins", "adjustments", revenue.alias("revenue"),
                      ratio(revenue, F.col("players")).alias("revenue_per_player"))


def player_cohort_value(players: DataFrame, facts: DataFrame, zones=None, start=START, as_of=AS_OF) -> DataFrame:
    """Retention and cumulative net revenue of each signup-month cohort, month by month and per market.

    ``facts`` are the sparse daily facts, so players and days without activity
    cost nothing; the months without any are filled in per cohort.
    """
    b = calendar_bounds(players, zones, start, as_of).withColumn("cohort", month_start(F.col("signup_day")))
    size = b.groupBy("market", "cohort").agg(F.count("*").alias("players"))
    active = (facts.select("market", "player_id", "day", "bets", (z(F.col("ggr")) - z(F.col("bonus_handle"))).alias("ngr"))
              .join(b.select("market", "player_id", "cohort", "from_day", "to_day"), ["market", "player_id"])
              .filter(F.col("day").between(F.greatest("from_day", "cohort"), F.col("to_day"))).withColumn("month", month_start(F.col("day"))))
    monthly = per_player_then_grain(active, ["market", "cohort", "month"], {"ngr": F.col("ngr")}, {"active": F.col("bets") > 0})
    first, last = F.greatest("cohort", month_start(as_date(start))), month_start(as_date(as_of))
    spine = size.filter(first <= last).select("market", "cohort", "players", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    so_far = Window.partitionBy("market", "cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    j = (spine.join(monthly, ["market", "cohort", "month"], "left").withColumns({"active": F.coalesce("active", F.lit(0)).cast("long"), "ngr": z(F.col("ngr")).cast(MONEY)})
         .withColumn("cumulative_ngr", F.sum("ngr").over(so_far).cast(MONEY)))
    return j.select("market", "cohort", "month", F.months_between("month", "cohort").cast("int").alias("month_no"), "players", "active",
                    ratio(F.col("active"), F.col("players")).alias("retention"), "ngr", "cumulative_ngr", ratio(F.col("cumulative_ngr"), F.col("players")).alias("value_per_player"))


def daily_player_sketches(rounds: DataFrame, zones=None, precision: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct bettors per market and day; copies of a round change nothing."""
    return (counted_rounds(rounds, zones, dedupe=False).groupBy("market", "day")
            .agg(F.hll_sketch_agg("player_id", F.lit(precision)).alias("bettors")))


def player_stickiness(sketches: DataFrame, windows=(1, 7, 30)) -> DataFrame:
    """Approximate distinct bettors per market over the days that end with each day, from stored daily sketches.

    Each sketch goes to every day whose window holds it and is merged there;
    the rounds are not read again.  With a precision of 14 the standard error
    is below 1 %.
    """
    span = sketches.groupBy("market").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = span.select("market", "last", F.explode(date_spine(F.col("first"), F.col("last"))).alias("day"))
    spread = sketches.select("market", "bettors", F.posexplode(F.sequence(F.col("day"), F.date_add("day", max(windows) - 1))).alias("age", "day"))
    merged = spread.groupBy("market", "day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("bettors")))).alias(f"players_{n}") for n in windows])
    return spine.join(merged, ["market", "day"], "left").select("market", "day", *[F.coalesce(f"players_{n}", F.lit(0)).cast("long").alias(f"players_{n}") for n in windows])


# ---------------------------------------------------------------- per-player sequences


def _product_firsts(rounds: DataFrame, zones=None) -> DataFrame:
    """First / last play day per player and game type (no dedupe needed for min and max)."""
    r = (rounds.filter(F.col("outcome") != "void")
         .withColumn("day", local_date(F.col("played_at"), F.col("market"), _zones(zones))))
    per = r.groupBy("market", "player_id", "game_type").agg(F.min("day").alias("first_day"),
                                                             F.max("day").alias("last_day"))
    return per.groupBy("market", "player_id").agg(
        F.min("first_day").alias("first_play"), F.max("last_day").alias("last_play"),
        F.array_sort(F.collect_list(F.struct("first_day", "game_type"))).alias("_firsts"))


def product_sequence(rounds: DataFrame, zones=None) -> DataFrame:
    """First and last play, game types in order of first use (ties by name) and the sorted set."""
    p = _product_firsts(rounds, zones)
    in_order = F.transform(F.col("_firsts"), lambda s: s["game_type"])
    return p.select("market", "player_id", "first_play", "last_play", in_order.alias("products_in_order"),
                    F.array_sort(in_order).alias("product_set"), F.size(in_order).alias("product_count"))


def crossover_segments(rounds: DataFrame, zones=None) -> DataFrame:
    """Single-product or cross-over players, with direction and days between first plays."""
    p = _product_firsts(rounds, zones)
    first, second = F.try_element_at(F.col("_firsts"), F.lit(1)), F.try_element_at(F.col("_firsts"), F.lit(2))
    single = F.size("_firsts") == 1
    return p.select("market", "player_id", F.when(single, "single").otherwise("crossover").alias("segment"),
                    first["game_type"].alias("first_product"), second["game_type"].alias("second_product"),
                    F.when(~single, F.concat(first["game_type"], F.lit(" to "), second["game_type"])).alias("direction"),
                    F.when(~single, F.datediff(second["first_day"], first["first_day"])).alias("days_to_second"))


def approx_daily_active_players(rounds: DataFrame, zones=None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct betting players per market and local day (HyperLogLog++ sketches).

    Copies of a round do not change a distinct count, so no dedupe shuffle
    is spent; each task keeps one small sketch per (market, day).
    """
    r = counted_rounds(rounds, zones, dedupe=False)
    return r.groupBy("market", "day").agg(F.approx_count_distinct("player_id", rsd).alias("players"))


# ---------------------------------------------------------------- promotions


def promo_outcomes(rounds: DataFrame, zones=None) -> DataFrame:
    """Settle promotional bets (paid partly from bonus funds) and total them per reward type and month.

    Settlement, first match: 'void'; 'open' (outstanding); 'no boost' for a
    push; 'discrepancy' when a manual adjustment touched the bet; 'cashed out'
    when a won bet returned less than its stake; else 'won' or 'lost'.  The
    reward type is the game type the bonus was used on.
    """
    r = dedupe_copies(rounds.filter(F.col("bonus_stake") > 0), ["round_id"])
    o = F.col("outcome")
    settle = (F.when(o == "void", "void").when(o == "open", "open").when(o == "push", "no boost")
              .when(F.coalesce(F.col("adjustment"), zero()) != 0, "discrepancy")
              .when((o == "won") & (F.col("win") < F.col("stake")), "cashed out")
              .otherwise(o))
    r = r.withColumn("settlement", settle).withColumn(
        "month", month_start(local_date(F.col("played_at"), F.col("market"), _zones(zones))))
    settled = ~F.col("settlement").isin("void", "open")
    labels = ("cashed out", "no boost", "discrepancy", "void", "lost", "won", "open")
    return r.groupBy("market", "month", F.col("game_type").alias("reward_type")).agg(
        zsum(F.when(settled, F.col("stake"))).alias("handle"),
        zsum(F.when(settled, F.col("win"))).alias("payout"),
        zsum(F.when(settled, F.col("bonus_stake"))).alias("bonus_cost"),
        *[F.count(F.when(F.col("settlement") == s, True)).alias(s.replace(" ", "_")) for s in labels],
        zsum(F.when(F.col("settlement") == "open", F.col("bonus_stake"))).alias("outstanding_bonus"))


def free_bet_flow(issued: DataFrame, bets: DataFrame) -> DataFrame:
    """Free bets issued, placed and won per player and day.

    ``issued``: (player_id, day, promo_json) where the amount sits under
    ``amount_key`` in JSON text (empty text is no amount); ``bets``:
    (player_id, day, stake, payout) of free bets, where a row that only
    reports a payout has a null stake and is no bet placed.
    """
    amount = F.get_json_object(F.col("promo_json"), "$.amount").try_cast(MONEY)
    iss = issued.select("player_id", "day", F.lit(1).alias("issued"), F.coalesce(amount, zero()).alias("issued_amount"),
                        F.lit(0).alias("placed"), zero().alias("placed_amount"), F.lit(0).alias("won"),
                        zero().alias("won_amount"))
    bt = bets.select("player_id", "day", F.lit(0).alias("issued"), zero().alias("issued_amount"),
                     F.col("stake").isNotNull().cast("int").alias("placed"), F.coalesce(F.col("stake").cast(MONEY), zero()).alias("placed_amount"),
                     (F.col("payout") > 0).cast("int").alias("won"),
                     F.coalesce(F.col("payout").cast(MONEY), zero()).alias("won_amount"))
    return iss.unionByName(bt).groupBy("player_id", "day").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("issued", "placed", "won")],
        *[zsum(F.col(c)).alias(c) for c in ("issued_amount", "placed_amount", "won_amount")])


def daily_rewards(points: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Loyalty points earned per product and spent, and bonus money net of voids, per player and day.

    ``points``: (player_id, day, product, points) - positive earned, negative
    spent; ``bonuses``: (player_id, day, amount, voided boolean).
    """
    cols = [F.sum(F.when((F.col("points") > 0) & (F.col("product") == t), F.col("points"))).alias(f"{t}_points")
            for t in GAME_TYPES]
    pts = points.groupBy("player_id", "day").agg(
        *cols, F.sum(F.when(F.col("points") > 0, F.col("points"))).alias("points_earned"),
        (-F.sum(F.when(F.col("points") < 0, F.col("points")))).alias("points_spent"))
    bon = bonuses.groupBy("player_id", "day").agg(
        zsum(F.col("amount")).alias("bonus_issued"),
        zsum(F.when(F.col("voided"), F.col("amount"))).alias("bonus_voided"))
    j = pts.join(bon, ["player_id", "day"], "full")
    pcols = [f"{t}_points" for t in GAME_TYPES] + ["points_earned", "points_spent"]
    return j.select("player_id", "day", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in pcols],
                    z(F.col("bonus_issued")).cast(MONEY).alias("bonus_issued"),
                    (z(F.col("bonus_issued")) - z(F.col("bonus_voided"))).cast(MONEY).alias("bonus_net"))


def daily_sessions(logins: DataFrame, zones=None) -> DataFrame:
    """Login flag, distinct sessions and minutes per player and local day.

    ``logins``: (market, player_id, session_id, started_at, ended_at).
    Minutes count minute boundaries crossed (both ends truncated to the
    minute), each session once.
    """
    s = logins.withColumn("day", local_date(F.col("started_at"), F.col("market"), _zones(zones)))
    minutes = F.timestamp_diff("MINUTE", F.date_trunc("minute", "started_at"), F.date_trunc("minute", "ended_at"))
    per = s.groupBy("market", "player_id", "day", "session_id").agg(F.max(minutes).alias("minutes"))
    return per.groupBy("market", "player_id", "day").agg(
        F.lit(True).alias("logged_in"), F.count("*").alias("sessions"),
        F.sum("minutes").cast("long").alias("minutes"))


def level_by_day(changes: DataFrame, as_of="2024-01-30") -> DataFrame:
    """Each player's level on every day from the first change through ``as_of``.

    ``changes``: (player_id, changed_at, seq, new_level).  The last change of
    a day wins (by time, then seq).  Each day's level is expanded only up to
    the next change, not over the whole horizon.
    """
    day_last = (changes.withColumn("day", F.to_date("changed_at"))
                .groupBy("player_id", "day")
                .agg(F.max_by("new_level", F.struct("changed_at", "seq")).alias("level")))
    # Rows are one per player and change day, so the per-player window is bounded by the day count.
    w = Window.partitionBy("player_id").orderBy("day")
    nxt = F.lead("day").over(w)
    ranged = day_last.withColumn("_to", F.least(F.coalesce(F.date_sub(nxt, 1), as_date(as_of)), as_date(as_of)))
    return ranged.select("player_id", F.explode(date_spine(F.col("day"), F.col("_to"))).alias("day"),
                         F.col("level").cast("int").alias("level"))


# ---------------------------------------------------------------- jobs


class GamingInputs:
    """The gaming tables of one folder, dealt to as many tasks as they need, however large they are.

    With ``since`` only the activity from that day on is read, and a day before it, as time zones shift it.
    """

    def __init__(self, spark: SparkSession, folder: str, since=None):
        self.players = load(spark, folder, "players")
        self.rounds = load(spark, folder, "game_rounds")
        self.wallet = load(spark, folder, "wallet_transactions")
        self.tasks = tasks_for(self.rounds, self.wallet)
        if since is not None:
            recent = lambda stamp: F.col(stamp) >= F.date_sub(as_date(since), 1).cast("timestamp_ntz")
            self.rounds = self.rounds.filter(recent("played_at"))
            self.wallet = self.wallet.filter(recent("requested_at") | recent("processed_at"))

    def games(self) -> DataFrame:
        return daily_game_stats(self.rounds, tasks=self.tasks)

    def cash(self) -> DataFrame:
        return daily_cash_flow(self.wallet, tasks=self.tasks)

    def facts(self) -> DataFrame:
        return daily_facts(self.cash(), self.games(), self.tasks)

    def sparse(self) -> DataFrame:
        return calendar_facts(self.players, self.facts())

    def spine(self) -> DataFrame:
        return market_day_spine(self.players)


def rebuild_player_day_fact(players: DataFrame, facts: DataFrame, path: str, from_day, zones=None,
                            start=START, as_of=AS_OF) -> None:
    """Daily rebuild: replace the stored fact table's day partitions from ``from_day`` on.

    Earlier days stay as stored; rerunning the same rebuild gives the same
    table (dynamic partition overwrite).
    """
    from meridian.sources.snapshots import refresh_partitions
    # Only the rebuilt days are generated: the calendar starts at from_day and facts are cut there first.
    first = max(str(start), str(from_day))
    recent = facts.filter(F.col("day") >= as_date(first))
    refresh_partitions(player_day_fact(players, recent, zones, first, as_of), path, "day", from_day)


def run_player_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar partitioned by day and return the stored table."""
    from meridian.session import run_dir
    from meridian.sources.writers import write_and_read
    cal = player_calendar(load(spark, folder, "players"))
    return write_and_read(cal, f"{run_dir(spark, 'player_calendar')}/player_calendar", partition_by=["day"],
                          sort_by=["market", "player_id"], gathered=True)


def run_daily_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    return daily_acquisition(load(spark, folder, "players"))


def run_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return conversion_funnel(load(spark, folder, "players"))


def run_player_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return player_tiers(load(spark, folder, "players"))


def run_daily_game_stats(spark: SparkSession, folder: str) -> DataFrame:
    return daily_game_stats(load(spark, folder, "game_rounds"))


def run_daily_cash_flow(spark: SparkSession, folder: str) -> DataFrame:
    return daily_cash_flow(load(spark, folder, "wallet_transactions"))


def run_player_day_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table partitioned by day, rebuild its last day as the daily job does, return it."""
    from meridian.session import run_dir
    from meridian.sources.writers import materialize
    g = GamingInputs(spark, folder)
    facts = g.facts()
    path = f"{run_dir(spark, 'player_day_fact')}/player_day_fact"
    materialize(player_day_fact(g.players, facts, tasks=g.tasks), path, partition_by=["day"], sort_by=["market", "player_id"], gathered=True)
    rebuild_player_day_fact(g.players, GamingInputs(spark, folder, since=AS_OF).facts(), path, AS_OF)
    stored = spark.read.parquet(path)
    return stored.select(*FACT_COLUMNS)


def run_convert_currency(spark: SparkSession, folder: str) -> DataFrame:
    return convert_currency(GamingInputs(spark, folder).games())


def run_gaming_kpis(spark: SparkSession, folder: str) -> DataFrame:
    g = GamingInputs(spark, folder)
    return gaming_kpis(g.sparse(), g.spine())


def run_bonus_budget(spark: SparkSession, folder: str) -> DataFrame:
    return bonus_budget(run_gaming_kpis(spark, folder))


def run_active_users(spark: SparkSession, folder: str) -> DataFrame:
    g = GamingInputs(spark, folder)
    return active_users(g.cash(), g.games(), g.players, g.spine(), tasks=g.tasks)


def run_selected_kpi(spark: SparkSession, folder: str, kpi: str = "handle") -> DataFrame:
    g = GamingInputs(spark, folder)
    return selected_kpi(g.sparse(), g.players, g.spine(), kpi)


def run_period_over_period(spark: SparkSession, folder: str) -> DataFrame:
    g = GamingInputs(spark, folder)
    return period_over_period(g.sparse(), g.spine())


def run_promotion_comparison(spark: SparkSession, folder: str) -> DataFrame:
    g = GamingInputs(spark, folder)
    return promotion_comparison(g.sparse(), g.spine())


def run_poker_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return poker_kpis(GamingInputs(spark, folder).games())


def run_product_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return product_sequence(load(spark, folder, "game_rounds"))


def run_crossover_segments(spark: SparkSession, folder: str) -> DataFrame:
    return crossover_segments(load(spark, folder, "game_rounds"))


def run_approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_active_players(load(spark, folder, "game_rounds"))


def run_promo_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return promo_outcomes(load(spark, folder, "game_rounds"))



def product_preferences(rounds: DataFrame, zones=None, sep: str = ", ") -> DataFrame:
    """Per player, game types in order of first play as one text list, with the favourite by handle.

    The favourite is the game type with the largest settled handle (ties by
    name); both come from one per-(player, game type) partial aggregate.
    """
    from meridian.operators.relational import ordered_string_agg
    r = (rounds.filter(F.col("outcome") != "void").dropDuplicates(["round_id"])
         .withColumn("day", local_date(F.col("played_at"), F.col("market"), _zones(zones))))
    per = r.groupBy("market", "player_id", "game_type").agg(
        F.min("day").alias("first_day"),
        F.sum(F.when(F.col("outcome").isin(*COUNTED_OUTCOMES), F.col("stake"))).alias("handle"))
    listed = ordered_string_agg(per.withColumn("_o", F.struct("first_day", "game_type")), ["market", "player_id"],
                                "game_type", "_o", sep, alias="products")
    fav = per.groupBy("market", "player_id").agg(
        F.min_by("game_type", F.struct((-F.coalesce(F.col("handle"), F.lit(0))).alias("h"), F.col("game_type")))
        .alias("favourite"))
    return listed.join(fav, ["market", "player_id"])


def run_product_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return product_preferences(load(spark, folder, "game_rounds"))


def run_player_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    g = GamingInputs(spark, folder)
    return player_cohort_value(g.players, g.facts())


def run_player_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per market and day, and answer from the stored ones."""
    from meridian.session import run_dir
    from meridian.sources.writers import write_and_read
    path = f"{run_dir(spark, 'player_stickiness')}/daily_players"
    return player_stickiness(write_and_read(daily_player_sketches(load(spark, folder, "game_rounds")), path, sort_by=["market", "day"]))


def run_unplayed_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily cash and game tables in buckets of the player, and report from the stored ones."""
    from meridian.session import run_dir
    from meridian.sources.writers import store_bucketed
    g, path = GamingInputs(spark, folder), run_dir(spark, "unplayed_deposits")
    run = path.rsplit("-", 1)[1]
    stored = [store_bucketed(df, f"{path}/{name}", f"{name}_{run}", ["market", "player_id"], sort_by=["day"])
              for name, df in (("daily_cash", daily_cash_flow(g.wallet)), ("daily_games", g.games()))]
    return unplayed_deposits(*stored)
