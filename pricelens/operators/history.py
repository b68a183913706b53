"""Signals through time: backfilled direction, its hit rate, month-end risk labels, weekly ranks, gaps.

Every input here is first reduced to weekly or daily means per region, so the
windows below are partitioned by region (or week) and hold calendar-bounded
series, never raw observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import week_end
from pricelens.functions.labels import DIRECTION_DOWN, DIRECTION_UP, direction_label, pct_change
from pricelens.operators.volatility import label_volatility


def direction_history(weekly: DataFrame) -> DataFrame:
    """The direction table as it would have read at each observed week of each region."""
    w = Window.partitionBy("region").orderBy("week_end")
    a = F.col("avg_price")
    enough = F.row_number().over(w) >= 4
    hist = weekly.select(
        "region", "week_end",
        F.when(enough, (F.lag(a, 3).over(w) + F.lag(a, 2).over(w)) / 2).alias("prev_avg"),
        F.when(enough, (F.lag(a, 1).over(w) + a) / 2).alias("last_avg"),
    )
    raw = pct_change(F.col("prev_avg"), F.col("last_avg"))
    return hist.select(
        "region", "week_end", "prev_avg", "last_avg",
        direction_label(raw).alias("direction"), F.bround(raw, 1).alias("change_pct"),
    )


def direction_signal_hit_rate(weekly: DataFrame) -> DataFrame:
    """Share of Up/Down signals followed by a move the same way over the next two observed weeks."""
    hist = direction_history(weekly)
    w = Window.partitionBy("region").orderBy("week_end")
    nxt = weekly.select(
        "region", "week_end",
        ((F.lead("avg_price", 1).over(w) + F.lead("avg_price", 2).over(w)) / 2).alias("outcome"),
    )
    signals = hist.join(nxt, ["region", "week_end"]).where(
        F.col("direction").isin(DIRECTION_UP, DIRECTION_DOWN) & F.col("outcome").isNotNull()
    )
    hit = (
        ((F.col("direction") == DIRECTION_UP) & (F.col("outcome") > F.col("last_avg")))
        | ((F.col("direction") == DIRECTION_DOWN) & (F.col("outcome") < F.col("last_avg")))
    )
    return signals.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_signals"), F.count(F.when(hit, 1)).alias("n_hits"),
    ).withColumn("hit_rate", F.col("n_hits") / F.col("n_signals"))


def volatility_history(obs: DataFrame) -> DataFrame:
    """Baseline risk labels of all regions as of the end of every month of the data.

    Whole weeks are accumulated in order, each once.  A month's end adds the days
    up to then of the week that it cuts, if any, as one more weekly mean.
    """
    dated = obs.where(F.col("date").isNotNull() & F.col("region").isNotNull()).withColumn("day", F.to_date("date"))
    parts = dated.groupBy("region", F.last_day("day").alias("month_end"), week_end(F.col("day")).alias("week_end")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price_vnd").alias("s"))
    mean = F.sum("s") / F.sum("n")
    weeks = parts.groupBy("region", F.col("week_end").alias("at")).agg(mean.alias("avg_price"))
    cut = parts.where("week_end > month_end").select("region", F.col("month_end").alias("at"), (F.col("s") / F.col("n")).alias("cut"))
    last_month = obs.agg(F.trunc(F.to_date(F.max("date")), "MM").alias("m")).scalar()
    months = parts.groupBy("region").agg(F.trunc(F.min("month_end"), "MM").alias("first")).select(
        "region", F.explode(F.sequence("first", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    ends = months.select("region", F.last_day("month").alias("at")).join(cut, ["region", "at"], "left").select(
        "*", F.lit(True).alias("is_end"))
    # A week that ends with its month comes first.
    so_far = Window.partitionBy("region").orderBy("at", F.col("is_end").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    a, n, extra = F.col("avg_price"), F.col("whole"), F.col("cut").isNotNull().cast("long")
    grown = weeks.unionByName(ends, allowMissingColumns=True).select(
        "region", "at", "cut", "is_end", F.count(a).over(so_far).alias("whole"), F.avg(a).over(so_far).alias("mean"),
        F.var_pop(a).over(so_far).alias("spread")).where("is_end")
    # The sum of squared distances from the mean, with one more value.
    squares = F.coalesce(F.col("spread") * n, F.lit(0.0)) + F.coalesce(
        (F.col("cut") - F.col("mean")) ** 2 * n / (n + 1), F.lit(0.0))
    n_weeks = n + extra
    stats = grown.select(
        F.col("at").alias("month_end"), "region", F.when(n_weeks > 1, F.sqrt(squares / (n_weeks - 1))).alias("std_price"),
        n_weeks.alias("n_weeks"))
    return label_volatility(stats, keys=("month_end",)).select(
        "month_end", "region", "std_price", "n_weeks", "volatility_level")


def region_price_rank_by_week(weekly: DataFrame) -> DataFrame:
    """Rank of each region's weekly mean among that week's regions (ties share a rank)."""
    wk = Window.partitionBy("week_end")
    return weekly.select(
        "week_end", "region", "avg_price",
        F.rank().over(wk.orderBy(F.col("avg_price").desc())).cast("int").alias("price_rank"),
        F.count(F.lit(1)).over(wk).cast("int").alias("n_regions"),
    )


def weekly_coverage_gaps(weekly: DataFrame) -> DataFrame:
    """Per region: first and last observed week, observed and missing weeks, and the latest gap."""
    w = Window.partitionBy("region").orderBy(F.col("week_end").desc())
    ranked = weekly.select("region", "week_end", F.row_number().over(w).alias("_rn"))
    agg = ranked.groupBy("region").agg(
        F.min("week_end").alias("first_week"), F.max("week_end").alias("last_week"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.max(F.when(F.col("_rn") == 2, F.col("week_end"))).alias("_second"),
    )
    span = (F.datediff("last_week", "first_week") / 7 + 1).cast("long")
    return agg.select(
        "region", "first_week", "last_week", "n_weeks",
        (span - F.col("n_weeks")).alias("n_missing_weeks"),
        (F.datediff("last_week", "_second") / 7 - 1).cast("long").alias("last_gap_weeks"),
    )
