"""The yearly commodity masters taken together: label versions over time, and labels for every traded code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.operators.records import MASTER_LABEL_COLUMNS, code_length_filter
from hsledger.sources.tables import read_table

_LABELS = ", ".join(MASTER_LABEL_COLUMNS)

HS_MASTER_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT year, hs_code, {_LABELS} FROM hs_master),
r AS (
    SELECT *, count(*) OVER (PARTITION BY hs_code, year) > 1 AS several,
           year - row_number() OVER (PARTITION BY hs_code, {_LABELS} ORDER BY year) AS run
    FROM v
)
SELECT hs_code, {_LABELS}, min(year)::INT, max(year)::INT, max(year) = (SELECT max(year) FROM hs_master), bool_or(several)
FROM r GROUP BY hs_code, {_LABELS}, run
"""


def label_history(master: DataFrame) -> DataFrame:
    """One row per code, version of its labels and unbroken run of years that list the code with them.

    The rows valid in a year are exactly that year's distinct master rows. Codes
    that a year lists with several versions are marked ``is_ambiguous``. All
    steps work on one code's rows, so the master is shuffled once, by code.
    """
    versions = master.select("hs_code", *MASTER_LABEL_COLUMNS, "year").repartition("hs_code").distinct()
    place = F.row_number().over(Window.partitionBy("hs_code", *MASTER_LABEL_COLUMNS).orderBy("year"))
    several = F.count("*").over(Window.partitionBy("hs_code", "year")) > 1
    runs = versions.select("*", several.alias("several"), (F.col("year") - place).alias("run")).groupBy("hs_code", *MASTER_LABEL_COLUMNS, "run")
    found = runs.agg(F.min("year").alias("valid_from"), F.max("year").alias("valid_to"), F.bool_or("several").alias("is_ambiguous"))
    last_year = master.agg(F.max("year")).scalar()
    return found.select("hs_code", *MASTER_LABEL_COLUMNS, "valid_from", "valid_to", (F.col("valid_to") == last_year).alias("is_current"), "is_ambiguous")


def hs_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every commodity code's labels in the published masters, with the years it was valid."""
    return label_history(read_table(spark, tables_dir, "hs_master"))


def _only(column: str, source: str = "") -> str:
    return f"CASE WHEN count(DISTINCT {source or column}) = 1 THEN min({source or column}) END AS {column}"


def _filled(level: int) -> str:
    deeper = " + ".join(f"n{d}" for d in range(level + 1, 6))
    return f"""CASE WHEN n{level} = 0 AND {deeper} > 0 THEN (
        SELECT CASE WHEN count(DISTINCT m.level{level}) = 1 THEN min(m.level{level}) END FROM hs_master m
        WHERE m.year = o.label_year AND substr(m.hs_code, 1, {4 + level}) = substr(o.hs_code, 1, {4 + level})) END AS f{level}"""


COMPLETE_TRADE_MASTER_SQL = f"""
WITH t AS (SELECT DISTINCT year, cat01_code AS hs_code FROM stat_records WHERE length(cat01_code) = 9),
n AS (
    SELECT t.year, t.hs_code, arg_min(m.year, abs(m.year - t.year) * 10000 + m.year) AS label_year
    FROM t LEFT JOIN hs_master m ON m.hs_code = t.hs_code GROUP BY ALL
),
o AS (
    SELECT n.year, n.hs_code, n.label_year, {", ".join(_only(c, f"m.{c}") for c in MASTER_LABEL_COLUMNS)},
           {", ".join(f"count(m.level{d}) AS n{d}" for d in range(6))}
    FROM n LEFT JOIN hs_master m ON m.hs_code = n.hs_code AND m.year = n.label_year GROUP BY n.year, n.hs_code, n.label_year
),
f AS (SELECT *, {", ".join(_filled(d) for d in range(5))} FROM o)
SELECT year, hs_code, label_year, section_no, section_name, chapter_no, chapter_name,
       {", ".join(f"coalesce(level{d}, f{d})" for d in range(5))}, level5, unit2, {" + ".join(f"(f{d} IS NOT NULL)::INT" for d in range(5))}
FROM f
"""


def _single(column: str):
    """The only distinct non-null value of a group, or null."""
    return F.when(F.min(column) == F.max(column), F.min(column))


def completed_labels(master: DataFrame) -> DataFrame:
    """One row per year and code of ``master``, with gaps between its label levels closed.

    A column takes the only value that the code's rows hold; contradicting values
    give null. A level without a value above one that has a value takes the label
    that all codes with the same first characters (four for level 0, one more for
    each level) agree on. ``filled_levels`` counts these.
    """
    levels = range(5)
    label = lambda d: F.struct(F.lit(d).alias("level"), F.substring("hs_code", 1, 4 + d).alias("prefix"), F.col(f"level{d}").alias("label"))
    by_prefix = master.select("year", F.inline(F.array(*map(label, levels)))).where("label IS NOT NULL")
    agreed = by_prefix.groupBy("year", "level", "prefix").agg(_single("label").alias("label")).where("label IS NOT NULL")

    present = F.array(*(F.count(f"level{d}") > 0 for d in range(6)))
    own = master.groupBy("year", "hs_code").agg(*(_single(c).alias(c) for c in MASTER_LABEL_COLUMNS), present.alias("present"))
    gap = lambda d: ~F.col("present")[d] & F.exists(F.slice("present", d + 2, 5 - d), lambda deeper: deeper)
    gaps = F.filter(F.array(*(F.when(gap(d), F.struct(F.lit(d).alias("level"), F.substring("hs_code", 1, 4 + d).alias("prefix"))) for d in levels)), lambda g: g.isNotNull())
    fills = own.select("year", "hs_code", F.inline(gaps)).join(agreed, ["year", "level", "prefix"]).groupBy("year", "hs_code").agg(
        *(F.max(F.when(F.col("level") == d, F.col("label"))).alias(f"fill{d}") for d in levels), F.count("*").cast("int").alias("filled_levels")
    )
    filled = {f"level{d}": F.coalesce(f"level{d}", f"fill{d}") for d in levels}
    return own.join(fills, ["year", "hs_code"], "left").withColumns(filled).select("year", "hs_code", *MASTER_LABEL_COLUMNS, "filled_levels")


def complete_trade_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full labels for every commodity code traded in a year, from the nearest master year that lists the code.

    Of two years equally near, the earlier counts. Codes that no master lists
    keep null labels. Records are reduced to distinct codes per year first, and
    a code's master years travel as one short array, so no join multiplies rows.
    """
    master = read_table(spark, tables_dir, "hs_master")
    traded = code_length_filter(read_table(spark, tables_dir, "stat_records")).select("year", F.col("cat01_code").alias("hs_code")).distinct()
    listed = master.groupBy("hs_code").agg(F.collect_set("year").alias("years"))
    nearest = F.array_min(F.transform("years", lambda y: F.struct(F.abs(y - F.col("year")).alias("distance"), y.alias("year"))))["year"]
    dated = traded.join(listed, "hs_code", "left").select("year", "hs_code", nearest.alias("label_year"))
    labels = completed_labels(master).withColumnRenamed("year", "label_year")
    filled_levels = F.coalesce("filled_levels", F.lit(0)).alias("filled_levels")
    return dated.join(labels, ["label_year", "hs_code"], "left").select("year", "hs_code", "label_year", *MASTER_LABEL_COLUMNS, filled_levels)
