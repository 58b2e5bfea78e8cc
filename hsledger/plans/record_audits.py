"""Audits and building blocks over landed statistics records.

These reports answer "what did we land, and what would the trade job keep or
drop": repeated and restated records, odd value texts, late fetches, coverage
of the catalog, period-code checks, and the individual steps of the trade job
(period selection, measure split, pairing, code-length filter, master and
region lookups) as inspectable tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.functions.text import row_digest, token, ustrip
from hsledger.operators import records as rec
from hsledger.sources.tables import read_table, shared_dir


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stat_records")


RESTATED_PERIODS_SQL = """
SELECT dataset_id, year, month, cat01_code, cat02_code, customs, country_label,
       count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) > 1 AS revised
FROM stat_records
GROUP BY ALL
HAVING count(DISTINCT fetch_id) >= 2
"""


def restated_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys delivered by two or more fetches, and whether the later fetches changed the value.

    Distinct fetches and values are counted from sets that hold one entry per
    distinct fetch or value of the key, so a key's state stays bounded by its
    deliveries, without the row expansion that several distinct counts would
    need. Most keys have one delivery, so rows are dealt by key first: sets made
    before that would save nothing and overflow memory.
    """
    records = _records(spark, tables_dir).select(*rec.RECORD_KEY, "fetch_id", "fetched_at", "value")
    per_key = records.repartition(*rec.RECORD_KEY).groupBy(*rec.RECORD_KEY).agg(
        F.size(F.collect_set("fetch_id")).cast("bigint").alias("fetches"),
        (F.size(F.collect_set("value")) + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("distinct_values"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_key.where(F.col("fetches") >= 2).withColumn("revised", F.col("distinct_values") > 1)


VALUE_TEXT_ANOMALIES_SQL = """
WITH c AS (
    SELECT year,
           CASE
               WHEN value IS NULL THEN 'null'
               WHEN value = '' THEN 'empty'
               WHEN value = '-' THEN 'dash'
               WHEN regexp_full_match(trim(value), '[0-9]+') THEN 'padded'
               WHEN regexp_full_match(trim(value), '[0-9]+(,[0-9]+)+') THEN 'separator'
               ELSE 'other'
           END AS class
    FROM stat_records
    WHERE value IS NULL OR NOT regexp_full_match(value, '[0-9]+')
)
SELECT year, class, count(*) AS records FROM c GROUP BY ALL
"""


def value_text_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count value texts that are not plain digit strings per year, by the first matching class."""
    value = F.col("value")
    trimmed = ustrip(value)
    cls = (
        F.when(value.isNull(), "null")
        .when(value == "", "empty")
        .when(value == "-", "dash")
        .when(trimmed.rlike(r"^[0-9]+\z"), "padded")
        .when(trimmed.rlike(r"^[0-9]+(,[0-9]+)+\z"), "separator")
        .otherwise("other")
    )
    odd = _records(spark, tables_dir).where(value.isNull() | ~value.rlike(r"^[0-9]+\z"))
    return odd.groupBy("year", cls.alias("class")).agg(F.count(F.lit(1)).alias("records"))


LATE_FETCH_REPORT_SQL = """
WITH f AS (
    SELECT fetch_id, dataset_id, year, month,
           min(min(fetched_at)) OVER (PARTITION BY fetch_id) AS fetched_at
    FROM stat_records GROUP BY fetch_id, dataset_id, year, month
),
d AS (
    SELECT *, CAST(floor(epoch(fetched_at - (make_date(year, month, 1) + INTERVAL 1 MONTH)::TIMESTAMPTZ) / 86400) AS INTEGER) AS days_late
    FROM f
)
SELECT * FROM d WHERE days_late > 90
"""


def late_fetch_report(spark: SparkSession, tables_dir: str, max_days: int = 90) -> DataFrame:
    """Fetches landed more than ``max_days`` whole days after the end of the month they requested."""
    per_combo = _records(spark, tables_dir).groupBy("fetch_id", "dataset_id", "year", "month").agg(
        F.min("fetched_at").alias("combo_first")
    )
    first = per_combo.withColumn("fetched_at", F.min("combo_first").over(Window.partitionBy("fetch_id")))
    # Counted from the epoch, so that months end at midnight UTC in any session time zone.
    month_end = F.unix_date(F.add_months(F.make_date("year", "month", F.lit(1)), 1)) * 86400
    seconds = F.col("fetched_at").cast("double") - month_end
    days_late = F.floor(seconds / 86400).cast("int")
    return (
        first.withColumn("days_late", days_late)
        .where(F.col("days_late") > max_days)
        .select("fetch_id", "dataset_id", "year", "month", "fetched_at", "days_late")
    )


CATALOG_COVERAGE_REPORT_SQL = """
WITH c AS (
    SELECT dataset_id, CAST(trim(year) AS INTEGER) AS year FROM dataset_catalog
    WHERE kind = 'HS' AND regexp_full_match(trim(year), '[+-]?[0-9]+')
      AND CAST(trim(year) AS INTEGER) BETWEEN 2017 AND 2024
),
m AS (SELECT c.dataset_id, c.year, CAST(g.month AS INTEGER) AS month FROM c, generate_series(1, 12) g(month)),
r AS (SELECT dataset_id, year, month, count(*) AS n FROM stat_records GROUP BY ALL),
p AS (SELECT dataset_id, year, month, count(*) AS n FROM (SELECT DISTINCT * FROM stat_responses) GROUP BY ALL)
SELECT m.dataset_id, m.year, m.month, coalesce(r.n, 0) AS records, coalesce(p.n, 0) AS response_pages
FROM m LEFT JOIN r USING (dataset_id, year, month) LEFT JOIN p USING (dataset_id, year, month)
"""


def catalog_coverage_report(spark: SparkSession, tables_dir: str, first_year: int = 2017, last_year: int = 2024) -> DataFrame:
    """For every HS dataset of the years covered and every month, the landed records and response pages.

    Records and pages are counted per (dataset, year, month) first; the twelve
    months per dataset are generated with ``sequence`` rather than a cross join.
    """
    catalog = rec.selected_catalog(read_table(spark, tables_dir, "dataset_catalog"))
    spine = catalog.where(F.col("year_int").between(first_year, last_year)).select(
        "dataset_id", F.col("year_int").alias("year"), F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    records = _records(spark, tables_dir).groupBy("dataset_id", "year", "month").agg(F.count(F.lit(1)).alias("records"))
    pages = (
        read_table(spark, tables_dir, "stat_responses")
        .groupBy("dataset_id", "year", "month")
        .agg(F.countDistinct("page_id").alias("response_pages"))
    )
    joined = spine.join(records, ["dataset_id", "year", "month"], "left").join(pages, ["dataset_id", "year", "month"], "left")
    return joined.select(
        "dataset_id",
        "year",
        "month",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("response_pages", F.lit(0)).cast("bigint").alias("response_pages"),
    )


DUPLICATE_RECORD_REPORT_SQL = """
WITH g AS (
    SELECT year, month, count(*) AS n FROM stat_records
    GROUP BY fetch_id, dataset_id, year, month, fetched_at, cat01_code, cat02_code, measure_label, customs,
             country_label, time_code, year_label, unit, value
)
SELECT year, month, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS repeated
FROM g GROUP BY year, month
"""


def duplicate_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (year, month): landed records, distinct records (null equal to null) and the repeats."""
    records = _records(spark, tables_dir)
    # As text, a time would depend on the session's time zone.
    values = (F.unix_micros(c) if kind == "timestamp" else c for c, kind in records.dtypes)
    per_row = records.groupBy("year", "month", row_digest(*values).alias("record")).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
    )


PERIOD_TIME_CODES_SQL = """
SELECT year, month, CAST(year AS VARCHAR) || '000000' AS expected_time_code,
       lpad(CAST(month AS VARCHAR), 2, '0') AS month2, count(*) AS rows,
       count(*) FILTER (WHERE time_code IS DISTINCT FROM CAST(year AS VARCHAR) || '000000'
                        OR NOT coalesce(starts_with(measure_label, CAST(month AS VARCHAR) || '月'), false)) AS mismatched
FROM stat_records GROUP BY ALL
"""


def period_time_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested period, records whose period code or month label disagrees with the request."""
    expected = F.concat(F.col("year").cast("string"), F.lit("000000"))
    month_prefix = F.concat(F.col("month").cast("string"), F.lit("月"))
    bad = ~F.col("time_code").eqNullSafe(expected) | ~F.coalesce(F.col("measure_label").startswith(month_prefix), F.lit(False))
    return _records(spark, tables_dir).groupBy("year", "month").agg(
        F.first(expected).alias("expected_time_code"),
        F.first(F.format_string("%02d", "month")).alias("month2"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad).alias("mismatched"),
    )


SPLIT_COMPOSITE_LABELS_SQL = """
SELECT 'country' AS kind, country_label AS label, split_part(country_label, '_', 1) AS token1,
       CASE WHEN country_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(country_label, '_', 2) END AS token2
FROM (SELECT DISTINCT country_label FROM stat_records WHERE country_label IS NOT NULL)
UNION ALL
SELECT 'measure', measure_label, split_part(measure_label, '_', 1),
       CASE WHEN measure_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(measure_label, '_', 2) END
FROM (SELECT DISTINCT measure_label FROM stat_records WHERE measure_label IS NOT NULL)
"""


def split_composite_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct country and measure label with its first and second '_' tokens."""
    records = _records(spark, tables_dir)
    labels = records.select(
        F.explode(F.array(F.struct(F.lit("country").alias("kind"), F.col("country_label").alias("label")),
                          F.struct(F.lit("measure").alias("kind"), F.col("measure_label").alias("label")))).alias("l")
    ).select("l.kind", "l.label")
    distinct = labels.where(F.col("label").isNotNull()).distinct()
    return distinct.select("kind", "label", token("label", 0).alias("token1"), token("label", 1).alias("token2"))


MEASURE_SPLIT_SQL = """
WITH r AS (
    SELECT *, split_part(measure_label, '_', 1) AS month_label,
           CASE WHEN measure_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(measure_label, '_', 2) END AS measure,
           CASE WHEN country_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(country_label, '_', 2) END AS country
    FROM stat_records
)
SELECT fetch_id, dataset_id, year, month, year_label, month_label, cat01_code, customs, country,
       CASE measure WHEN '金額' THEN 'amount' ELSE 'quantity' END AS measure_kind, unit, value
FROM r WHERE measure IN ('金額', '数量2')
"""


def measure_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and quantity-2 rows with month, measure and country taken from the composite labels."""
    return rec.measure_split(_records(spark, tables_dir))


PAIR_AMOUNT_QUANTITY_SQL = f"""
WITH s AS ({MEASURE_SPLIT_SQL})
SELECT a.dataset_id, a.year, a.month, a.year_label, a.month_label, a.cat01_code, a.customs, a.country,
       a.value AS amount, a.unit AS amount_unit, q.value AS quantity
FROM s a JOIN s q
  ON a.dataset_id IS NOT DISTINCT FROM q.dataset_id AND a.year IS NOT DISTINCT FROM q.year
 AND a.month IS NOT DISTINCT FROM q.month AND a.cat01_code IS NOT DISTINCT FROM q.cat01_code
 AND a.month_label IS NOT DISTINCT FROM q.month_label AND a.customs IS NOT DISTINCT FROM q.customs
 AND a.country IS NOT DISTINCT FROM q.country AND a.year_label IS NOT DISTINCT FROM q.year_label
WHERE a.measure_kind = 'amount' AND q.measure_kind = 'quantity'
"""


def pair_amount_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount record paired with every quantity-2 record of the same observation key, all datasets."""
    paired = rec.pair_amount_quantity(_records(spark, tables_dir))
    return paired.select(
        "dataset_id",
        "year",
        "month",
        "year_label",
        "month_label",
        "cat01_code",
        "customs",
        "country",
        "amount",
        "amount_unit",
        "quantity",
    )


TRADE_CODE_LENGTH_FILTER_SQL = "SELECT * FROM stat_records WHERE length(cat01_code) = 9"


def trade_code_length_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose commodity code has exactly nine characters, as the master lookup needs."""
    return rec.code_length_filter(_records(spark, tables_dir)).select(*rec.RECORD_COLUMNS)


ENRICH_WITH_MASTER_SQL = """
WITH c AS (SELECT DISTINCT year, cat01_code AS hs_code FROM stat_records WHERE length(cat01_code) = 9)
SELECT c.year, c.hs_code, m.section_no, m.section_name, m.chapter_no, m.chapter_name,
       m.level0, m.level1, m.level2, m.level3, m.level4, m.level5, m.unit2
FROM c LEFT JOIN hs_master m ON m.year = c.year AND m.hs_code = c.hs_code
"""


def enrich_with_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year's master labels for each distinct nine-character code in the records."""
    codes = (
        _records(spark, tables_dir)
        .where(F.length("cat01_code") == 9)
        .select("year", F.col("cat01_code").alias("hs_code"))
        .distinct()
    )
    enriched = rec.attach_master(codes, read_table(spark, tables_dir, "hs_master"))
    return enriched.select("year", "hs_code", *rec.MASTER_LABEL_COLUMNS)


ENRICH_WITH_REGION_SQL = """
WITH c AS (
    SELECT DISTINCT CASE WHEN country_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(country_label, '_', 2) END AS country
    FROM stat_records
)
SELECT c.country, r.region FROM c LEFT JOIN country_regions r ON c.country IS NOT DISTINCT FROM r.country
"""


def enrich_with_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region of each distinct country name the records carry; a country listed twice gives two rows."""
    countries = _records(spark, tables_dir).select(token("country_label", 1).alias("country")).distinct()
    return rec.attach_region(countries, read_table(spark, tables_dir, "country_regions")).select("country", "region")


SELECT_PERIOD_RECORDS_SQL = """
SELECT r.* FROM stat_records r
WHERE EXISTS (SELECT 1 FROM dataset_catalog c
              WHERE c.dataset_id = r.dataset_id AND c.kind = 'HS'
                AND regexp_full_match(trim(c.year), '[+-]?[0-9]+') AND CAST(trim(c.year) AS INTEGER) = r.year)
  AND r.time_code = CAST(r.year AS VARCHAR) || '000000'
  AND EXISTS (SELECT 1 FROM month_codes m
              WHERE m.month = lpad(CAST(r.month AS VARCHAR), 2, '0')
                AND list_contains(string_split(m.codes, ','), r.cat02_code))
"""


def select_period_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that a request for an HS dataset, its year and a month would return."""
    return rec.select_period_records(
        _records(spark, tables_dir),
        read_table(spark, tables_dir, "dataset_catalog"),
        read_table(spark, tables_dir, "month_codes"),
        check_time_code=True,
    ).select(*rec.RECORD_COLUMNS)


TRADE_REPORT_FROM_RECORDS_SQL = """
WITH sel AS (
    SELECT r.* FROM stat_records r
    WHERE EXISTS (SELECT 1 FROM dataset_catalog c
                  WHERE c.dataset_id = r.dataset_id AND c.kind = 'HS'
                    AND regexp_full_match(trim(c.year), '[+-]?[0-9]+') AND CAST(trim(c.year) AS INTEGER) = r.year)
      AND EXISTS (SELECT 1 FROM month_codes m
                  WHERE m.month = lpad(CAST(r.month AS VARCHAR), 2, '0')
                    AND list_contains(string_split(m.codes, ','), r.cat02_code))
),
s AS (
    SELECT *, split_part(measure_label, '_', 1) AS month_label,
           CASE WHEN measure_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(measure_label, '_', 2) END AS measure,
           CASE WHEN country_label LIKE '%\\_%' ESCAPE '\\' THEN split_part(country_label, '_', 2) END AS country
    FROM sel
),
p AS (
    SELECT a.dataset_id, a.year, a.month, a.year_label, a.month_label, a.cat01_code AS hs_code, a.customs, a.country,
           a.value AS amount, a.unit AS amount_unit, q.value AS quantity
    FROM s a JOIN s q
      ON a.dataset_id IS NOT DISTINCT FROM q.dataset_id AND a.year IS NOT DISTINCT FROM q.year
     AND a.month IS NOT DISTINCT FROM q.month AND a.cat01_code IS NOT DISTINCT FROM q.cat01_code
     AND a.month_label IS NOT DISTINCT FROM q.month_label AND a.customs IS NOT DISTINCT FROM q.customs
     AND a.country IS NOT DISTINCT FROM q.country AND a.year_label IS NOT DISTINCT FROM q.year_label
    WHERE a.measure = '金額' AND q.measure = '数量2' AND length(a.cat01_code) = 9
)
SELECT p.dataset_id, p.year, p.month, r.region, p.country, p.year_label, p.month_label, p.customs,
       m.section_no, m.section_name, m.chapter_no, m.chapter_name, p.hs_code,
       m.level0, m.level1, m.level2, m.level3, m.level4, m.level5,
       p.amount, p.amount_unit, p.quantity, m.unit2 AS quantity_unit
FROM p
LEFT JOIN hs_master m ON m.year = p.year AND m.hs_code = p.hs_code
LEFT JOIN country_regions r ON p.country IS NOT DISTINCT FROM r.country
"""


def trade_report_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trade table built from landed records: one row per paired amount and quantity, with labels and region."""
    return rec.trade_table(
        _records(spark, tables_dir),
        read_table(spark, tables_dir, "dataset_catalog"),
        read_table(spark, tables_dir, "month_codes"),
        read_table(spark, tables_dir, "hs_master"),
        read_table(spark, tables_dir, "country_regions"),
    )


LATEST_FETCH_UPSERT_SQL = """
WITH r AS (
    SELECT *, max(fetched_at) OVER (PARTITION BY dataset_id, year, month, cat01_code, cat02_code, customs, country_label) AS latest
    FROM stat_records
)
SELECT DISTINCT fetch_id, dataset_id, year, month, fetched_at, cat01_code, cat02_code, measure_label, customs,
       country_label, time_code, year_label, unit, value
FROM r WHERE fetched_at = latest
"""


# The trade table of the records as they stand, without values that a later fetch has replaced.
CURRENT_TRADE_SQL = f"""
WITH stat_records AS ({LATEST_FETCH_UPSERT_SQL})
SELECT * FROM ({TRADE_REPORT_FROM_RECORDS_SQL}) t
"""


def latest_fetch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every record: a later fetch of a record key replaces earlier values.

    The landed records are merged into a table kept by month under the shared
    checkpoint folder, which is then read back.
    """
    from hsledger.operators.upsert import merge_by_month
    from hsledger.sources.months import read_months

    records, table = _records(spark, tables_dir), shared_dir(spark, "latest-records")
    merge_by_month(spark, table, records)
    return read_months(spark, table, records.schema)
