"""Export statistics reports over landed records.

All reports read ``stat_records`` as landed: every row counts, repeats
included. Amount rows carry the measure ``金額`` (thousand yen), quantity rows
``数量2``; the destination country is the second token of ``country_label``.
Value texts are read as numbers only when, trimmed and without thousands
separators, they are plain ASCII digits, so ``-``, ``''`` and null add nothing.

Each report aggregates before any join or window so that the shuffle carries
one row per group rather than per record; windows partition by the report's
own grouping keys, whose groups are bounded by the number of countries, codes
or months rather than by the data volume.

The ``*_SQL`` constants state each report as DuckDB SQL over the same tables;
the tests compare the Spark result with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.operators.records import amount_rows, with_measures
from hsledger.sources.tables import read_table

# Shared DuckDB definitions: label tokens, measure flags and the numeric value.
RECORD_VIEW_SQL = """
    SELECT *,
        split_part(measure_label, '_', 1) AS month_label_sql,
        CASE WHEN measure_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(measure_label, '_', 2) END AS measure,
        CASE WHEN country_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(country_label, '_', 2) END AS country,
        CASE WHEN regexp_full_match(replace(trim(value), ',', ''), '[0-9]+')
             THEN CAST(replace(trim(value), ',', '') AS BIGINT) END AS number,
        coalesce(length(cat01_code) = 9, false) AS is_hs9
    FROM stat_records
"""


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_records")


def _amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_rows(_records(spark, tables_dir))


EXPORT_VALUE_BY_REGION_MONTH_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
a AS (SELECT * FROM r WHERE measure = '金額')
SELECT a.year, a.month, c.region, sum(a.number) AS amount_total, count(*) AS records
FROM a LEFT JOIN country_regions c ON a.country IS NOT DISTINCT FROM c.country
GROUP BY ALL
"""


def export_value_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total export amount per year, month and region.

    Amounts are first summed per (year, month, country); only that small table
    meets the country table, so a country listed under two regions counts in
    both without multiplying raw records.
    """
    per_country = _amounts(spark, tables_dir).groupBy("year", "month", "country").agg(
        F.sum("number").alias("amount_total"), F.count(F.lit(1)).alias("records")
    )
    regions = read_table(spark, tables_dir, "country_regions").select(F.col("country").alias("r_country"), "region")
    joined = per_country.join(regions, per_country["country"].eqNullSafe(regions["r_country"]), "left")
    return joined.groupBy("year", "month", "region").agg(
        F.sum("amount_total").alias("amount_total"), F.sum("records").cast("bigint").alias("records")
    )


# Export amount and amount records per month and destination (null included), as the streaming totals keep them.
STREAM_MONTHLY_TOTALS_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL})
SELECT year, month, country, sum(number) AS amount_total, count(*) AS records
FROM r WHERE measure = '金額' GROUP BY ALL
"""


EXPORT_VALUE_BY_CHAPTER_YEAR_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL})
SELECT year, substr(cat01_code, 1, 2) AS chapter, sum(number) AS amount_total,
       count(*) AS records, count(DISTINCT cat01_code) AS codes
FROM r WHERE measure = '金額' AND is_hs9
GROUP BY ALL
"""


def export_value_by_chapter_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total export amount, amount records and distinct codes per year and commodity chapter."""
    rows = _amounts(spark, tables_dir).where("is_hs9").withColumn("chapter", F.substring("cat01_code", 1, 2))
    return rows.groupBy("year", "chapter").agg(
        F.sum("number").alias("amount_total"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("cat01_code").alias("codes"),
    )


TOP_COUNTRIES_PER_COMMODITY_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT year, cat01_code AS hs_code, country, sum(number) AS amount_total
    FROM r WHERE measure = '金額' AND is_hs9 AND country IS NOT NULL
    GROUP BY ALL HAVING sum(number) IS NOT NULL
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY year, hs_code ORDER BY amount_total DESC, country ASC) AS rank
    FROM t
)
SELECT year, hs_code, CAST(rank AS INTEGER) AS rank, country, amount_total FROM k WHERE rank <= 5
"""


def top_countries_per_commodity(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` destination countries with the largest export amount per commodity and year.

    The rank filter on a row-number window lets Spark keep only the top rows of
    each group on the map side before the shuffle.
    """
    totals = (
        _amounts(spark, tables_dir)
        .where("is_hs9 AND country IS NOT NULL")
        .groupBy("year", F.col("cat01_code").alias("hs_code"), "country")
        .agg(F.sum("number").alias("amount_total"))
        .where(F.col("amount_total").isNotNull())
    )
    w = Window.partitionBy("year", "hs_code").orderBy(F.col("amount_total").desc(), F.col("country").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "hs_code", F.col("rank").cast("int"), "country", "amount_total")


TOP_COMMODITIES_PER_OFFICE_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT year, customs, cat01_code AS hs_code, sum(number) AS amount_total
    FROM r WHERE measure = '金額' AND is_hs9
    GROUP BY ALL HAVING sum(number) IS NOT NULL
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY year, customs ORDER BY amount_total DESC, hs_code ASC) AS rank
    FROM t
)
SELECT year, customs, CAST(rank AS INTEGER) AS rank, hs_code, amount_total FROM k WHERE rank <= 10
"""


def top_commodities_per_office(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` commodities with the largest export amount through each customs office per year."""
    totals = (
        _amounts(spark, tables_dir)
        .where("is_hs9")
        .groupBy("year", "customs", F.col("cat01_code").alias("hs_code"))
        .agg(F.sum("number").alias("amount_total"))
        .where(F.col("amount_total").isNotNull())
    )
    w = Window.partitionBy("year", "customs").orderBy(F.col("amount_total").desc(), F.col("hs_code").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "customs", F.col("rank").cast("int"), "hs_code", "amount_total")


UNIT_VALUE_PER_CODE_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT year, cat01_code AS hs_code,
           sum(CASE WHEN measure = '金額' THEN number END) AS amount_total,
           sum(CASE WHEN measure = '数量2' THEN number END) AS quantity_total
    FROM r WHERE measure IN ('金額', '数量2') AND is_hs9
    GROUP BY ALL
)
SELECT *, CASE WHEN quantity_total <> 0 THEN amount_total * 1000.0 / quantity_total END AS unit_value FROM t
"""


def unit_value_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export unit value (yen per quantity unit) of each commodity per year from its amount and quantity totals."""
    rows = with_measures(_records(spark, tables_dir)).where("(is_amount OR is_quantity) AND is_hs9")
    totals = rows.groupBy("year", F.col("cat01_code").alias("hs_code")).agg(
        F.sum(F.when(F.col("is_amount"), F.col("number"))).alias("amount_total"),
        F.sum(F.when(F.col("is_quantity"), F.col("number"))).alias("quantity_total"),
    )
    unit_value = F.when(F.col("quantity_total") != 0, F.col("amount_total") * 1000.0 / F.col("quantity_total"))
    return totals.withColumn("unit_value", unit_value)


def record_unit_values(records: DataFrame, key: list[str]) -> DataFrame:
    """One row per record key that has exactly one amount and one quantity row, both numeric, quantity above 0.

    ``uv`` is the amount in yen per quantity unit (amounts are thousand yen).
    """
    rows = with_measures(records).where("(is_amount OR is_quantity) AND is_hs9").withColumn("hs_code", F.col("cat01_code"))
    per_key = rows.groupBy(*key).agg(
        F.count_if("is_amount").alias("n_amount"),
        F.count_if("is_quantity").alias("n_quantity"),
        F.max(F.when(F.col("is_amount"), F.col("number"))).alias("amount"),
        F.max(F.when(F.col("is_quantity"), F.col("number"))).alias("quantity"),
    )
    kept = per_key.where(
        (F.col("n_amount") == 1)
        & (F.col("n_quantity") == 1)
        & F.col("amount").isNotNull()
        & (F.col("quantity") > 0)
    )
    return kept.withColumn("uv", F.col("amount") * 1000.0 / F.col("quantity"))


UNIT_VALUE_KEY = ["dataset_id", "year", "month", "hs_code", "customs", "country_label"]

UNIT_VALUE_OUTLIERS_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
k AS (
    SELECT dataset_id, year, month, cat01_code AS hs_code, customs, country_label,
           count(*) FILTER (WHERE measure = '金額') AS n_a,
           count(*) FILTER (WHERE measure = '数量2') AS n_q,
           max(CASE WHEN measure = '金額' THEN number END) AS a,
           max(CASE WHEN measure = '数量2' THEN number END) AS q
    FROM r WHERE measure IN ('金額', '数量2') AND is_hs9
    GROUP BY ALL
),
u AS (SELECT *, a * 1000.0 / q AS uv FROM k WHERE n_a = 1 AND n_q = 1 AND a IS NOT NULL AND q > 0),
s AS (
    SELECT year, hs_code, quantile_cont(uv, 0.25) AS q1, quantile_cont(uv, 0.75) AS q3
    FROM u GROUP BY ALL HAVING count(*) >= 5
)
SELECT u.dataset_id, u.year, u.month, u.hs_code, u.customs, u.country_label, u.uv, s.q1, s.q3
FROM u JOIN s USING (year, hs_code)
WHERE u.uv < s.q1 - 3 * (s.q3 - s.q1) OR u.uv > s.q3 + 3 * (s.q3 - s.q1)
"""


def unit_value_outliers(spark: SparkSession, tables_dir: str, fence: float = 3.0, min_keys: int = 5) -> DataFrame:
    """Record keys whose unit value lies beyond ``fence`` interquartile ranges of their commodity's year.

    Quartiles are exact (linear interpolation) and computed in one window per
    (year, commodity); a group holds at most one row per office, country and
    month of that commodity.
    """
    uv = record_unit_values(_records(spark, tables_dir), UNIT_VALUE_KEY)
    w = Window.partitionBy("year", "hs_code")
    stats = uv.withColumns(
        {
            "n_keys": F.count(F.lit(1)).over(w),
            "q1": F.percentile("uv", 0.25).over(w),
            "q3": F.percentile("uv", 0.75).over(w),
        }
    )
    iqr = F.col("q3") - F.col("q1")
    flagged = stats.where(
        (F.col("n_keys") >= min_keys)
        & ((F.col("uv") < F.col("q1") - fence * iqr) | (F.col("uv") > F.col("q3") + fence * iqr))
    )
    return flagged.select(*UNIT_VALUE_KEY, "uv", "q1", "q3")


YOY_EXPORT_GROWTH_BY_CHAPTER_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT year, substr(cat01_code, 1, 2) AS chapter, sum(number) AS amount_total
    FROM r WHERE measure = '金額' AND is_hs9 GROUP BY ALL
)
SELECT t.year, t.chapter, t.amount_total, p.amount_total AS prev_total,
       CASE WHEN p.amount_total <> 0 AND t.amount_total IS NOT NULL
            THEN (t.amount_total - p.amount_total) * 1.0 / p.amount_total END AS growth
FROM t LEFT JOIN t p ON p.chapter = t.chapter AND p.year = t.year - 1
"""


def yoy_export_growth_by_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of export amount per commodity chapter; a missing previous year gives null."""
    totals = (
        _amounts(spark, tables_dir)
        .where("is_hs9")
        .groupBy("year", F.substring("cat01_code", 1, 2).alias("chapter"))
        .agg(F.sum("number").alias("amount_total"))
    )
    w = Window.partitionBy("chapter").orderBy("year")
    prev = F.lag(F.struct("year", "amount_total")).over(w)
    with_prev = totals.withColumn("prev", prev).withColumn(
        "prev_total", F.when(F.col("prev.year") == F.col("year") - 1, F.col("prev.amount_total"))
    )
    growth = F.when(
        (F.col("prev_total") != 0) & F.col("amount_total").isNotNull(),
        (F.col("amount_total") - F.col("prev_total")) / F.col("prev_total"),
    )
    return with_prev.select("year", "chapter", "amount_total", "prev_total", growth.alias("growth"))


MONTH_OVER_MONTH_CHANGE_BY_COUNTRY_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT country, year, month, sum(number) AS amount_total
    FROM r WHERE measure = '金額' AND country IS NOT NULL GROUP BY ALL
)
SELECT t.country, t.year, t.month, t.amount_total, p.amount_total AS prev_total,
       t.amount_total - p.amount_total AS change
FROM t LEFT JOIN t p ON p.country = t.country AND p.year * 12 + p.month = t.year * 12 + t.month - 1
"""


def month_over_month_change_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly export amount per destination country and its change from the previous calendar month.

    Records are first reduced to one row per (country, month), so the window
    per country holds only that country's months, however many records it has.
    """
    totals = (
        _amounts(spark, tables_dir)
        .where(F.col("country").isNotNull())
        .groupBy("country", "year", "month")
        .agg(F.sum("number").alias("amount_total"))
        .withColumn("month_index", F.col("year") * 12 + F.col("month"))
    )
    w = Window.partitionBy("country").orderBy("month_index")
    prev = F.lag(F.struct("month_index", "amount_total")).over(w)
    with_prev = totals.withColumn("prev", prev).withColumn(
        "prev_total", F.when(F.col("prev.month_index") == F.col("month_index") - 1, F.col("prev.amount_total"))
    )
    return with_prev.select(
        "country",
        "year",
        "month",
        "amount_total",
        "prev_total",
        (F.col("amount_total") - F.col("prev_total")).alias("change"),
    )


COUNTRY_SHARE_OF_COMMODITY_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT year, cat01_code AS hs_code, country, sum(number) AS amount_total
    FROM r WHERE measure = '金額' AND is_hs9 AND country IS NOT NULL GROUP BY ALL
),
s AS (SELECT *, sum(amount_total) OVER (PARTITION BY year, hs_code) AS code_total FROM t)
SELECT year, hs_code, country, amount_total,
       CASE WHEN code_total <> 0 THEN amount_total * 1.0 / code_total END AS share
FROM s
"""


def country_share_of_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination country's share of a commodity's yearly export amount."""
    totals = (
        _amounts(spark, tables_dir)
        .where("is_hs9 AND country IS NOT NULL")
        .groupBy("year", F.col("cat01_code").alias("hs_code"), "country")
        .agg(F.sum("number").alias("amount_total"))
    )
    code_total = F.sum("amount_total").over(Window.partitionBy("year", "hs_code"))
    with_total = totals.withColumn("code_total", code_total)
    share = F.when(F.col("code_total") != 0, F.col("amount_total") / F.col("code_total"))
    return with_total.select("year", "hs_code", "country", "amount_total", share.alias("share"))


EXPORT_CONCENTRATION_BY_COMMODITY_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
t AS (
    SELECT year, cat01_code AS hs_code, country, sum(number) AS total
    FROM r WHERE measure = '金額' AND is_hs9 AND country IS NOT NULL GROUP BY ALL
    HAVING sum(number) > 0
),
s AS (SELECT *, sum(total) OVER (PARTITION BY year, hs_code) AS code_total FROM t)
SELECT year, hs_code, count(*) AS countries, sum((total * 1.0 / code_total) ^ 2) AS hhi
FROM s GROUP BY ALL
"""


def export_concentration_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Herfindahl index of each commodity's yearly exports across destination countries."""
    totals = (
        _amounts(spark, tables_dir)
        .where("is_hs9 AND country IS NOT NULL")
        .groupBy("year", F.col("cat01_code").alias("hs_code"), "country")
        .agg(F.sum("number").alias("total"))
        .where(F.col("total") > 0)
    )
    per_code = totals.groupBy("year", "hs_code").agg(
        F.count(F.lit(1)).alias("countries"),
        F.sum("total").alias("code_total"),
        F.sum(F.col("total").cast("double") * F.col("total").cast("double")).alias("sum_sq"),
    )
    hhi = F.col("sum_sq") / (F.col("code_total").cast("double") * F.col("code_total").cast("double"))
    return per_code.select("year", "hs_code", "countries", hhi.alias("hhi"))


UNMATCHED_TRADE_CODES_SQL = """
SELECT year, cat01_code AS hs_code, count(*) AS records
FROM stat_records r
WHERE length(cat01_code) = 9
  AND NOT EXISTS (SELECT 1 FROM hs_master m WHERE m.year = r.year AND m.hs_code = r.cat01_code)
GROUP BY ALL
"""


def unmatched_trade_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine-character commodity codes in the records that the same year's master does not list.

    Records are counted per (year, code) before the anti-join, so only one row
    per code meets the master.
    """
    counts = (
        _records(spark, tables_dir)
        .where(F.length("cat01_code") == 9)
        .groupBy("year", F.col("cat01_code").alias("hs_code"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    master_codes = read_table(spark, tables_dir, "hs_master").select("year", "hs_code").distinct()
    return counts.join(master_codes, ["year", "hs_code"], "left_anti")


UNKNOWN_TRADE_COUNTRIES_SQL = """
WITH r AS (
    SELECT country_label,
           CASE WHEN country_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(country_label, '_', 2) END AS country
    FROM stat_records
)
SELECT country_label, country, count(*) AS records
FROM r
WHERE NOT EXISTS (SELECT 1 FROM country_regions c WHERE c.country IS NOT DISTINCT FROM r.country)
GROUP BY ALL
"""


def unknown_trade_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country labels whose country name has no row in the country-to-region table (null equals null)."""
    from hsledger.functions.text import token

    counts = (
        _records(spark, tables_dir)
        .groupBy("country_label")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("country", token("country_label", 1))
    )
    known = read_table(spark, tables_dir, "country_regions").select(F.col("country").alias("known")).distinct()
    unknown = counts.join(known, counts["country"].eqNullSafe(known["known"]), "left_anti")
    return unknown.select("country_label", "country", "records")


UNPAIRED_MEASURES_REPORT_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
k AS (
    SELECT dataset_id, year, month, cat01_code, month_label_sql, customs, country, year_label,
           bool_or(measure = '金額') AS has_a, bool_or(measure = '数量2') AS has_q
    FROM r WHERE measure IN ('金額', '数量2')
    GROUP BY ALL
)
SELECT year, month,
       count(*) FILTER (WHERE has_a AND has_q) AS paired,
       count(*) FILTER (WHERE has_a AND NOT has_q) AS amount_only,
       count(*) FILTER (WHERE has_q AND NOT has_a) AS quantity_only
FROM k GROUP BY ALL
"""


def unpaired_measures_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, observation keys with both measures, with only an amount, or with only a quantity."""
    from hsledger.operators.records import PAIR_KEY

    rows = with_measures(_records(spark, tables_dir)).where("is_amount OR is_quantity")
    keys = rows.groupBy(*PAIR_KEY).agg(F.max("is_amount").alias("has_a"), F.max("is_quantity").alias("has_q"))
    return keys.groupBy("year", "month").agg(
        F.count_if(F.col("has_a") & F.col("has_q")).alias("paired"),
        F.count_if(F.col("has_a") & ~F.col("has_q")).alias("amount_only"),
        F.count_if(F.col("has_q") & ~F.col("has_a")).alias("quantity_only"),
    )
