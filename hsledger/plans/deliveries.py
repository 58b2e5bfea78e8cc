"""What successive deliveries of the same records added and changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.functions.text import AMOUNT_MEASURE, row_digest, token, value_number
from hsledger.operators.records import RECORD_COLUMNS, RECORD_KEY
from hsledger.operators.upsert import merge_by_month
from hsledger.sources.tables import read_table, shared_dir

SERIES = ["dataset_id", "year", "month"]

# Replays the history: for every delivery, all rows that are the latest of their key at that time.
EXPORT_TOTAL_VINTAGES_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM stat_records WHERE split_part(measure_label, '_', 2) = '金額'
),
a AS (
    SELECT *, struct_pack(c := cat01_code, m := cat02_code, o := customs, l := country_label) AS k,
           CASE WHEN regexp_full_match(replace(trim(value), ',', ''), '[0-9]+') THEN replace(trim(value), ',', '')::BIGINT ELSE 0 END AS amount
    FROM r
),
t AS (SELECT DISTINCT dataset_id, year, month, fetched_at FROM a),
known AS (
    SELECT t.fetched_at AS as_of, a.*, rank() OVER (PARTITION BY t.dataset_id, t.year, t.month, t.fetched_at, k ORDER BY a.fetched_at DESC) AS age,
           min(a.fetched_at) OVER (PARTITION BY t.dataset_id, t.year, t.month, t.fetched_at, k) AS first_at
    FROM t JOIN a ON (a.dataset_id, a.year, a.month) = (t.dataset_id, t.year, t.month) AND a.fetched_at <= t.fetched_at
),
totals AS (
    SELECT dataset_id, year, month, as_of, count(*) AS records, sum(amount)::BIGINT AS total,
           coalesce(sum(amount) FILTER (WHERE first_at = as_of), 0)::BIGINT AS new
    FROM known WHERE age = 1 GROUP BY ALL
)
SELECT dataset_id, year, month, as_of AS fetched_at, records, total AS amount_total, new AS new_amount,
       (total - new - lag(total, 1, 0) OVER (PARTITION BY dataset_id, year, month ORDER BY as_of))::BIGINT AS revised_amount
FROM totals
"""


def _so_far(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*SERIES).orderBy("fetched_at"))


def export_total_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's export total as known after every fetch, and how much of its change is new or revised.

    A delivery of a record key adds its own amount and takes back that of the
    key's delivery before. Summed by fetch, these changes are few, and running
    sums over them give the total at any time without replaying the history.
    Rows are dealt by record key once, which serves all steps up to the sums.
    """
    records = read_table(spark, tables_dir, "stat_records").where(token("measure_label", 1) == AMOUNT_MEASURE)
    distinct = records.repartition(*RECORD_KEY).distinct().withColumn("amount", F.coalesce(value_number("value"), F.lit(0)))
    delivered = distinct.groupBy(*RECORD_KEY, "fetched_at").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    history = Window.partitionBy(*RECORD_KEY).orderBy("fetched_at")
    before = delivered.withColumns({"n_before": F.lag("n").over(history), "amount_before": F.lag("amount").over(history)})
    known = F.col("n_before").isNotNull()
    changes = before.groupBy(*SERIES, "fetched_at").agg(
        F.sum(F.col("n") - F.coalesce("n_before", F.lit(0))).alias("more"),
        F.sum(F.when(~known, F.col("amount")).otherwise(0)).alias("new_amount"),
        F.sum(F.when(known, F.col("amount") - F.col("amount_before")).otherwise(0)).alias("revised_amount"),
    )
    change = changes.withColumn("change", F.col("new_amount") + F.col("revised_amount"))
    return change.select(*SERIES, "fetched_at", _so_far("more").alias("records"), _so_far("change").alias("amount_total"), "new_amount", "revised_amount")


DELIVERY_REPORT_SQL = """
WITH d AS (
    SELECT dataset_id, year, month, fetched_at, struct_pack(c := cat01_code, m := cat02_code, o := customs, l := country_label) AS k,
           list_sort(list(DISTINCT coalesce('=' || value, 'null'))) AS texts
    FROM stat_records GROUP BY ALL
),
p AS (
    SELECT *, lag(texts) OVER w AS before, row_number() OVER w AS turn
    FROM d WINDOW w AS (PARTITION BY dataset_id, year, month, k ORDER BY fetched_at)
),
t AS (SELECT DISTINCT dataset_id, year, month, fetched_at FROM d),
c AS (
    SELECT dataset_id, year, month, fetched_at, count(*) FILTER (WHERE turn = 1) AS new_keys,
           count(*) FILTER (WHERE turn > 1 AND texts != before) AS revised_keys,
           count(*) FILTER (WHERE turn > 1 AND texts = before) AS repeated_keys
    FROM p GROUP BY ALL
)
SELECT c.*, (SELECT count(DISTINCT k) FROM d WHERE (d.dataset_id, d.year, d.month) = (c.dataset_id, c.year, c.month) AND d.fetched_at < c.fetched_at)
            - revised_keys - repeated_keys AS kept_keys
FROM c
"""


def delivery_report(records: DataFrame) -> DataFrame:
    """Per delivery (dataset, month and fetch time): keys that are new, revised, repeated, and kept from earlier ones.

    Deliveries count in the order of their fetch time, whatever order they
    landed in. A key is revised if its set of value texts differs from that of
    its delivery before. Only counts are wanted, so a digest stands for the key's
    texts; rows are dealt by it once, which serves all steps up to the counts.
    """
    key = [*SERIES, "item"]
    item = row_digest(*(c for c in RECORD_KEY if c not in SERIES)).alias("item")
    dealt = records.select(*SERIES, item, "fetched_at", "value").repartition(*key)
    texts = F.struct(F.sort_array(F.collect_set("value")).alias("texts"), F.max(F.col("value").isNull()).alias("has_null"))
    delivered = dealt.groupBy(*key, "fetched_at").agg(texts.alias("values"))
    before = F.lag("values").over(Window.partitionBy(*key).orderBy("fetched_at"))
    counts = delivered.withColumn("before", before).groupBy(*SERIES, "fetched_at").agg(
        F.count_if(F.col("before").isNull()).alias("new_keys"),
        F.count_if(F.col("before") != F.col("values")).alias("revised_keys"),
        F.count_if(F.col("before") == F.col("values")).alias("repeated_keys"),
    )
    kept = _so_far("new_keys") - F.col("new_keys") - F.col("revised_keys") - F.col("repeated_keys")
    return counts.withColumn("kept_keys", kept)


def merge_deliveries(spark: SparkSession, records: DataFrame, table_dir: str) -> DataFrame:
    """Merge all deliveries in ``records`` into the table of current records at ``table_dir``; return their report."""
    merge_by_month(spark, table_dir, records.select(*RECORD_COLUMNS))
    return delivery_report(records)


def merge_record_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed delivery merged into a table kept by month under the shared checkpoint folder, with a report of each."""
    return merge_deliveries(spark, read_table(spark, tables_dir, "stat_records"), shared_dir(spark, "current-records"))
