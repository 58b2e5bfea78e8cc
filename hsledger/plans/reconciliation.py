"""Accounting for landed records: which of them reach the trade table, and which landed by only one way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.functions.text import AMOUNT_MEASURE, QUANTITY2_MEASURE, row_digest
from hsledger.operators import records as rec
from hsledger.sources import responses as rs
from hsledger.sources.tables import read_table

TRADE_DROP_REASONS_SQL = """
WITH r AS (
    SELECT s.*, split_part(measure_label, '_', 2) AS measure, split_part(measure_label, '_', 1) AS month_label,
           CASE WHEN contains(country_label, '_') THEN split_part(country_label, '_', 2) END AS country,
           EXISTS (SELECT 1 FROM dataset_catalog c WHERE c.dataset_id = s.dataset_id AND kind = 'HS' AND try_cast(trim(c.year) AS INT) = s.year) AS in_catalog,
           EXISTS (SELECT 1 FROM month_codes m WHERE try_cast(m.month AS INT) = s.month AND s.cat02_code IN (split_part(codes, ',', 1), split_part(codes, ',', 2))) AS in_period
    FROM stat_records s
),
k AS (
    SELECT *, in_catalog AND in_period AND measure IN ('金額', '数量2') AS able,
           struct_pack(a := dataset_id, b := year, c := month, d := cat01_code, e := month_label, f := customs, g := country, h := year_label) AS k
    FROM r
),
p AS (
    SELECT *, bool_or(able AND measure = '金額') OVER same AND bool_or(able AND measure = '数量2') OVER same AS paired
    FROM k WINDOW same AS (PARTITION BY k)
)
SELECT year, month,
       CASE WHEN NOT in_catalog THEN 'dataset' WHEN NOT in_period THEN 'period' WHEN NOT able THEN 'measure' WHEN NOT paired THEN 'unpaired'
            WHEN cat01_code IS NULL OR length(cat01_code) != 9 THEN 'code' ELSE 'used' END AS outcome,
       count(*) AS records
FROM p GROUP BY ALL
"""


def trade_drop_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many landed records of each month the trade table uses, and how many each rule is the first to drop.

    Outcomes, in order: 'dataset' (no such dataset of the year), 'period' (not a
    category code of the month), 'measure' (neither amount nor quantity 2),
    'unpaired' (no partner of the other measure), 'code' (not nine characters)
    and 'used'. A month's counts add up to its landed records.

    Pairing needs no join: amounts and quantities are counted per observation,
    and both are paired where neither count is 0. Records dropped earlier share
    one group per month and rule, so they are added up before the shuffle.
    """
    records = rec.with_labels(read_table(spark, tables_dir, "stat_records"))
    catalog = rec.selected_catalog(read_table(spark, tables_dir, "dataset_catalog"))
    datasets = catalog.select("dataset_id", F.col("year_int").alias("year"), F.lit(True).alias("in_catalog")).distinct()
    months = read_table(spark, tables_dir, "month_codes")
    codes = months.select(F.col("month").try_cast("int").alias("month"), F.explode(F.slice(F.split("codes", ","), 1, 2)).alias("cat02_code"), F.lit(True).alias("in_period"))
    known = records.join(datasets, ["dataset_id", "year"], "left").join(codes.distinct(), ["month", "cat02_code"], "left")
    dropped = (
        F.when(F.col("in_catalog").isNull(), "dataset")
        .when(F.col("in_period").isNull(), "period")
        .when(~F.coalesce(F.col("measure").isin(AMOUNT_MEASURE, QUANTITY2_MEASURE), F.lit(False)), "measure")
    )
    observation = [c for c in rec.PAIR_KEY if c not in ("year", "month")]
    groups = known.withColumn("dropped", dropped).select("year", "month", "dropped", "measure", *(F.when(F.col("dropped").isNull(), F.col(c)).alias(c) for c in observation))
    counts = groups.groupBy("year", "month", "dropped", *observation).agg(
        F.count("*").alias("records"), F.count_if(F.col("measure") == AMOUNT_MEASURE).alias("amounts"), F.count_if(F.col("measure") == QUANTITY2_MEASURE).alias("quantities")
    )
    outcome = (
        F.when(F.col("dropped").isNotNull(), F.col("dropped"))
        .when((F.col("amounts") == 0) | (F.col("quantities") == 0), "unpaired")
        .when(F.coalesce(F.length("cat01_code") != 9, F.lit(True)), "code")
        .otherwise("used")
    )
    return counts.groupBy("year", "month", outcome.alias("outcome")).agg(F.sum("records").alias("records"))


def compare_feeds(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """Per dataset and month: records parsed from ``pages``, ``landed`` records, and distinct records that both hold.

    Both feeds go through one grouping by record that remembers the side, so
    repeated records are added up before the shuffle and no join is needed.
    """
    series, fields = ["dataset_id", "year", "month"], list(rs.RECORD_FIELDS)
    record = row_digest(*(F.nullif(c, F.lit("")) for c in fields)).alias("record")
    side = lambda df, parsed: df.select(*series, record, F.lit(parsed).alias("parsed"))
    both = side(rs.parse_records(pages), True).unionByName(side(landed, False))
    per_record = both.groupBy(*series, "record").agg(F.count_if("parsed").alias("in_pages"), F.count_if(~F.col("parsed")).alias("in_landed"))
    counts = per_record.groupBy(*series).agg(
        F.sum("in_pages").alias("page_records"), F.sum("in_landed").alias("landed_records"), F.count_if((F.col("in_pages") > 0) & (F.col("in_landed") > 0)).alias("shared_records")
    )
    landed_by = F.when(F.col("landed_records") == 0, "responses").when(F.col("page_records") == 0, "records").otherwise("both")
    return counts.withColumn("landed", landed_by)


def response_vs_record_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all response pages, archived ones included, against landed records per dataset and month."""
    pages = reduce(DataFrame.unionByName, rs.distinct_pages_of(*(read_table(spark, tables_dir, t) for t in ("stat_responses", "archived_responses"))))
    return compare_feeds(pages, read_table(spark, tables_dir, "stat_records"))
