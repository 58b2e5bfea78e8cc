"""Access to the landed tables and the shared folder for durable intermediate output."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Landed tables this library reads, each stored as ``<name>.parquet`` in one folder.
TABLES = (
    "tariff_pages",
    "chapter_sections",
    "hs_master",
    "dataset_catalog",
    "month_codes",
    "country_regions",
    "stat_records",
    "stat_responses",
    "archived_responses",
    "check_logs",
    "published_masters",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landed table."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_base(spark: SparkSession) -> str:
    """The folder for durable intermediates: the session's ``spark.checkpoint.dir``.

    A cluster must name a shared folder there. Only a local-mode session that
    leaves it unset gets a fresh scratch folder of its own (as tests do); on a
    cluster an unset setting is an error, never a machine-local fallback.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="hsledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
        return base
    raise RuntimeError("spark.checkpoint.dir is not set; durable output needs a shared folder")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's durable output."""
    return os.path.join(checkpoint_base(spark), f"{purpose}-{uuid.uuid4().hex}")


def finished_table(spark: SparkSession, folder: str) -> str | None:
    """The path of a table directly under ``folder`` whose writing ended well, if there is one."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = [status.getPath() for status in fs.listStatus(place)] if fs.exists(place) else []
    return min((table.toString() for table in tables if fs.exists(table.suffix("/_SUCCESS"))), default=None)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders written since the innermost ``passing_tables`` began; None outside of any.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``written`` makes inside, at the end or after an error."""
    outer, made = _passing.get(), []
    _passing.set(made)
    try:
        yield
    finally:
        _passing.set(outer)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def results_only(spark: SparkSession, build: Callable[[], tuple[DataFrame, ...]], purpose: str) -> tuple[DataFrame, ...]:
    """The tables that ``build`` returns, written; all others that it wrote on the way are removed."""
    outer = _passing.get()
    with passing_tables(spark):
        results = build()
        _passing.set(outer)
        return tuple(written(table, purpose) for table in results)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the checkpoint folder, and read again.

    Like ``durable``, this cuts the lineage, with less disk: columns are
    compressed, and the shuffle files behind the table are freed as soon as it
    is written. A job of many such steps then needs the local disk of its
    largest step, not of all steps together.
    """
    spark = df.sparkSession
    path, before = shared_dir(spark, purpose), spark.conf.get(FREE_SHUFFLES, "false")
    if (made := _passing.get()) is not None:
        made.append(path)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan (for example
    the repaired tariff outline, which feeds both leaves and header lookups),
    so the expensive steps before it run once and a lost executor re-reads the
    checkpoint instead of recomputing them.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_base(spark))
    return df.checkpoint(eager=True)
