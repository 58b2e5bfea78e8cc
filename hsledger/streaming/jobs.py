"""Structured Streaming jobs over landed statistics files.

Each job reads landed Parquet files as a stream (``readStream``), keeps its
progress and state in a checkpoint folder, and writes every micro-batch
idempotently: a batch replayed after a failure rewrites the same output, so
a restart neither loses nor duplicates rows.

* ``parse_responses_stream`` – response pages to record rows; a page
  delivered twice is parsed once (streaming deduplication on ``page_id``).
* ``monthly_totals_stream`` – running export totals per month and country; a
  stateful aggregation in update mode, merged into a versioned table, so late
  records update the month they belong to.
* ``trade_report_stream`` – the trade table kept current: each batch lands its
  records and rebuilds exactly the months it touched.

``run_available`` drives a job to the end of the files present now
(``availableNow`` trigger); the same jobs run continuously with a processing
-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.operators import records as rec
from hsledger.operators.upsert import merge_by_month
from hsledger.plans.backfill import read_trade_months
from hsledger.sources.months import MONTH, publish_months, read_months
from hsledger.sources import responses as rs
from hsledger.sources.tables import read_table, shared_dir, table_path, written


def _stream_of(spark: SparkSession, source_dir: str, glob: str, schema, files_per_batch: int | None) -> DataFrame:
    """A stream of what matches ``glob`` in ``source_dir``: single files, and all files of matching folders."""
    reader = spark.readStream.format("parquet").schema(schema).option("basePath", source_dir)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces even a plain name is a pattern; without one Spark takes the path itself, maybe a file, as basePath.
    return reader.load(os.path.join(source_dir, f"{{{glob}}}"))


def run_available(query) -> None:
    """Wait for a started ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name[2:]))
    return sorted(found)


def latest_version(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"v={versions[-1]}"))


def merge_batch(spark: SparkSession, updates: DataFrame, epoch_id: int, table_dir: str, key: list[str]) -> None:
    """Write version ``epoch_id`` of a keyed table: the previous version with ``updates`` replacing their keys.

    The previous version is the newest one below ``epoch_id``, so replaying an
    epoch after a crash recomputes the same version; keys compare null-safely.
    """
    earlier = [v for v in _versions(spark, table_dir) if v < epoch_id]
    out = os.path.join(table_dir, f"v={epoch_id}")
    if earlier:
        prev = spark.read.parquet(os.path.join(table_dir, f"v={earlier[-1]}"))
        cond = [prev[k].eqNullSafe(updates[k]) for k in key]
        kept = prev.join(updates.select(*key), cond, "left_anti")
        merged = kept.unionByName(updates.select(*prev.columns))
    else:
        merged = updates
    merged.write.mode("overwrite").parquet(out)


def parse_responses_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream that parses landed response pages into the records table at ``out_dir``.

    Each micro-batch writes its records to ``out_dir/batch=<epoch>`` with
    overwrite, so a replayed batch replaces its own output.
    """
    schema = spark.read.parquet(os.path.join(source_dir, glob)).schema
    pages = _stream_of(spark, source_dir, glob, schema, files_per_batch).dropDuplicates(["page_id"])
    records = rs.parse_records(pages)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={epoch_id}"))

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_parsed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*rs.PAGE_COLUMNS, "record_no", *rs.RECORD_FIELDS.keys())


MONTHLY_TOTALS_KEY = ["year", "month", "country"]


def monthly_totals_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the running totals of export amount and amount records per (year, month, country).

    No watermark drops late rows: a record fetched long after its month still
    updates that month. The aggregation state lives in the checkpoint; each
    batch's updated groups are merged into ``table_dir``.
    """
    schema = spark.read.parquet(os.path.join(source_dir, glob)).schema
    amounts = rec.amount_rows(_stream_of(spark, source_dir, glob, schema, files_per_batch))
    totals = amounts.groupBy(*MONTHLY_TOTALS_KEY).agg(
        F.sum("number").alias("amount_total"), F.count(F.lit(1)).alias("records")
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(spark, batch, epoch_id, table_dir, MONTHLY_TOTALS_KEY)

    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def trade_report_stream(
    spark: SparkSession,
    source_dir: str,
    tables_dir: str,
    work_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream that keeps the trade table at ``work_dir/trade`` current as records land.

    Each batch is merged into the current records at ``work_dir/records``, where
    a later fetch of a record replaces the earlier one. The trade table of exactly
    the months that the batch touched is then built again from these and
    published. Both steps give the same tables when a batch is replayed.
    """
    schema = spark.read.parquet(os.path.join(source_dir, glob)).schema
    stream = _stream_of(spark, source_dir, glob, schema, files_per_batch)
    records_dir, trade_dir = os.path.join(work_dir, "records"), os.path.join(work_dir, "trade")

    def write(batch: DataFrame, epoch_id: int) -> None:
        landed = written(batch.select(*rec.RECORD_COLUMNS), "landed-batch")
        session, months = landed.sparkSession, landed.select(*MONTH).distinct()
        merge_by_month(session, records_dir, landed)
        trade = rec.trade_table(
            read_months(session, records_dir, landed.schema, months=months),
            read_table(session, tables_dir, "dataset_catalog"),
            read_table(session, tables_dir, "month_codes"),
            read_table(session, tables_dir, "hs_master"),
            read_table(session, tables_dir, "country_regions"),
        )
        publish_months(trade, months, trade_dir, order=("hs_code",))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _table_dir(tables_dir: str) -> str:
    return os.path.dirname(table_path(tables_dir, "stat_records"))


def stream_parse_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response pages parsed by the streaming job over the landed page files, read back as a table."""
    run = shared_dir(spark, "stream_parse_responses")
    out = os.path.join(run, "records")
    run_available(
        parse_responses_stream(spark, _table_dir(tables_dir), out, os.path.join(run, "checkpoint"), glob="stat_responses.parquet")
    )
    return read_parsed_records(spark, out)


def stream_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running export totals per month and country maintained by the streaming job, as of the files landed now."""
    run = shared_dir(spark, "stream_monthly_totals")
    table = os.path.join(run, "totals")
    run_available(
        monthly_totals_stream(spark, _table_dir(tables_dir), table, os.path.join(run, "checkpoint"), glob="stat_records.parquet")
    )
    current = latest_version(spark, table)
    return current.select(*MONTHLY_TOTALS_KEY, "amount_total", "records")


def stream_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade table maintained by the streaming job, as of the records landed now."""
    run = shared_dir(spark, "stream_trade_report")
    run_available(
        trade_report_stream(
            spark, _table_dir(tables_dir), tables_dir, run, os.path.join(run, "checkpoint"), glob="stat_records.parquet"
        )
    )
    return read_trade_months(spark, os.path.join(run, "trade"))
