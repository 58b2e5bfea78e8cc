"""Approximate reports: distinct counts, heavy hitters and unit-value quantiles.

Each uses a bounded-memory summary where an exact answer would need a group's
whole contents, and an exact answer where the intermediate is already small:
distinct codes are counted from (year, country, code) triples (a HyperLogLog++
sketch is an option), quantiles are read from counts of narrow value ranges, and
heavy hitters are exact because totals per (year, code) are a partial
aggregation bounded by the number of codes, not by the records.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.operators.records import amount_rows
from hsledger.plans.trade_stats import record_unit_values
from hsledger.sources.tables import read_table

# Relative standard error of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Share of a year's export amount that makes a code a heavy hitter.
HEAVY_SHARE = 0.01
# Relative width of the value ranges that quantiles are read from.
QUANTILE_WIDTH = 0.02


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_records")


def approx_distinct_codes_per_country(spark: SparkSession, tables_dir: str, method: str = "exact") -> DataFrame:
    """Distinct nine-character commodities exported to each country per year.

    ``method='exact'`` (default) counts with two aggregations: (year, country,
    code) triples first, partially aggregated on the map side, then triples per
    (year, country). The intermediate is bounded by the number of distinct
    triples, not by records. ``method='sketch'`` uses HyperLogLog++ instead,
    for inputs whose distinct codes per group are too many to list; its error
    on groups of a handful of codes can exceed 5%.
    """
    rows = amount_rows(_records(spark, tables_dir)).where("is_hs9 AND country IS NOT NULL")
    if method == "sketch":
        return rows.groupBy("year", "country").agg(
            F.approx_count_distinct("cat01_code", rsd=DISTINCT_RSD).cast("double").alias("approx_codes")
        )
    triples = rows.groupBy("year", "country", "cat01_code").agg(F.lit(1).alias("one")).drop("one")
    return triples.groupBy("year", "country").agg(F.count(F.lit(1)).cast("double").alias("approx_codes"))


def approx_top_codes_by_value(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Commodities holding at least ``share`` of a year's export amount, with their amount."""
    totals = (
        amount_rows(_records(spark, tables_dir))
        .where("is_hs9")
        .groupBy("year", F.col("cat01_code").alias("hs_code"))
        .agg(F.sum("number").alias("amount_total"))
    )
    year_total = F.sum("amount_total").over(Window.partitionBy("year"))
    with_share = totals.withColumn("share", F.col("amount_total") / year_total)
    return with_share.where(F.col("share") >= share).select(
        "year", "hs_code", F.col("amount_total").cast("double").alias("approx_amount")
    )


UV_KEY = ["dataset_id", "year", "month", "hs_code", "customs", "country_label"]


def range_quantiles(values: DataFrame, group: list[str], value: str, **shares: float) -> DataFrame:
    """Per group the number of values ``n`` and one quantile per named share, within ``QUANTILE_WIDTH`` of the exact one.

    Values (0 or more) are counted in ranges that each grow by ``QUANTILE_WIDTH``, so a group of any
    size becomes a few thousand counts at most. A rank's value lies between its range's smallest and
    largest value; quantiles interpolate between the two nearest ranks.
    """
    ranges = values.groupBy(*group, F.floor(F.log(value) / math.log1p(QUANTILE_WIDTH)).alias("range")).agg(
        F.count(F.lit(1)).alias("held"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    whole = Window.partitionBy(*group)
    ranked = ranges.withColumn("start", F.sum("held").over(whole.orderBy("low")) - F.col("held")).withColumn("n", F.sum("held").over(whole))

    def value_at(rank: F.Column) -> F.Column:
        inside = (rank - F.col("start")) / F.greatest(F.col("held") - 1, F.lit(1))
        here = (F.col("start") <= rank) & (rank < F.col("start") + F.col("held"))
        return F.max(F.when(here, F.col("low") + (F.col("high") - F.col("low")) * inside))

    quantiles = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("n") - 1)
        below, above = value_at(F.floor(place)), value_at(F.ceil(place))
        quantiles.append((below + (above - below) * F.max(place - F.floor(place))).alias(name))
    return ranked.groupBy(*group).agg(F.max("n").alias("n"), *quantiles)


def approx_unit_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of record unit values per chapter and year, with the exact count."""
    uv = record_unit_values(_records(spark, tables_dir), UV_KEY)
    per_record = uv.select("year", F.substring("hs_code", 1, 2).alias("chapter"), F.col("uv").cast("double"))
    return range_quantiles(per_record, ["year", "chapter"], "uv", p50=0.5, p90=0.9)
