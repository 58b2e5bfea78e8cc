"""Releasing the commodity master, and holding it against what was published before."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.functions.text import ustrip
from hsledger.operators import hierarchy as hier
from hsledger.operators import outline as ol
from hsledger.operators.quality import master_quality_report
from hsledger.plans.master_reports import append_check_log
from hsledger.plans.tariff import CHAPTER_COLUMNS, FIRST_YEAR, first_chapter_lines
from hsledger.sources.sinks import MASTER_COLUMNS, PUBLISHED_MASTER_NAMES, write_master
from hsledger.sources.tables import read_table, shared_dir, written

# The schedule's Japanese chapter pages, and the edition's year in their path.
CHAPTER_PAGE = r"j_[0-9]{2}\.htm\z"
EDITION_YEAR = r"exp/([0-9]{4})"


def release_master(
    spark: SparkSession, tables_dir: str, out_dir: str, years: list[int] | None = None, run_at: dt.datetime | None = None
) -> DataFrame:
    """Build, check and save the masters of all landed editions, or of those in ``years``.

    Under ``out_dir`` the job writes ``master`` (one CSV per year with the
    published column names, whatever the checks find), ``check_log`` (the 23
    counts per year, added to those of earlier runs) and ``rejects`` (outline
    rows without a description cell, which belong to no place in the hierarchy;
    also added). The outline and the master are stored once and read by all of
    these. Returns, per page, the master rows saved from it and those rejected.
    """
    if years is not None and min(years, default=FIRST_YEAR) < FIRST_YEAR:
        raise ValueError(f"schedule editions are known from {FIRST_YEAR} on")
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    year = F.regexp_extract("url", EDITION_YEAR, 1).try_cast("int")
    pages = read_table(spark, tables_dir, "tariff_pages").where((F.col("status") == 200) & F.col("url").rlike(CHAPTER_PAGE))
    if years is not None:
        pages = pages.where(year.isin(years))
    outline = written(ol.extract_outline_rows(pages), "outline")
    rejected = F.col("description").isNull()
    repaired = written(ol.repaired_outline(outline.where(~rejected)), "repaired-outline")
    lines = first_chapter_lines(read_table(spark, tables_dir, "chapter_sections"))
    flat = hier.flatten_outline(repaired).withColumn("year", year).join(lines, "chapter", "left")
    master = written(flat.select("year", *CHAPTER_COLUMNS, "hs_code", *hier.MASTER_LEVELS, "unit2", "url"), "master")

    append_check_log(master_quality_report(master), os.path.join(out_dir, "check_log"), run_at)
    write_master(master, os.path.join(out_dir, "master"), fmt="csv", names=PUBLISHED_MASTER_NAMES)
    rejects = outline.where(rejected).select("url", "row_pos", "code6", "code3", F.lit(run_at).cast("timestamp").alias("run_at"), year.alias("year"))
    rejects.write.mode("append").partitionBy("year").parquet(os.path.join(out_dir, "rejects"))

    saved = master.groupBy("url").agg(F.count("*").alias("master_rows"))
    refused = outline.groupBy("url").agg(F.count_if(rejected).alias("rejected_rows"))
    listed = pages.select("url").distinct().join(saved, "url", "left").join(refused, "url", "left").na.fill(0)
    return listed.select("url", year.alias("year"), F.substring("url", -6, 2).alias("chapter"), "master_rows", "rejected_rows")


def release_commodity_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed edition's master built, checked and saved under the shared checkpoint folder, with a report of each page."""
    return release_master(spark, tables_dir, shared_dir(spark, "master-release"))


def master_differences(built: DataFrame, published: DataFrame) -> DataFrame:
    """Where two masters (year and the master's columns) differ, code by code and label by label.

    ``difference`` is 'only built' or 'only published' for a row without a
    counterpart, or 'changed', with one line per ``column`` and its two texts.
    Blank and missing texts are equal, and so are texts that differ only in
    surrounding white space.

    A code may be listed several times. Equal rows of both sides cancel one to
    one first; the others are then paired in the order of their labels. So a code
    listed once here and twice there gives exactly one row without counterpart.
    """
    labels = [c for c in MASTER_COLUMNS if c != "hs_code"]
    text = F.struct(*(F.nullif(ustrip(c), F.lit("")).alias(c) for c in labels)).alias("labels")
    sides = built.select("year", "hs_code", text, F.lit(1).alias("side")).union(published.select("year", "hs_code", text, F.lit(-1).alias("side")))
    surplus = sides.groupBy("year", "hs_code", "labels").agg(F.sum("side").alias("n")).where("n != 0")
    left = surplus.select("year", "hs_code", "labels", F.signum("n").alias("side"), F.explode(F.sequence(F.lit(1), F.abs("n"))))
    paired = left.withColumn("pair", F.row_number().over(Window.partitionBy("year", "hs_code", "side").orderBy("labels")))
    one = lambda side: F.max(F.when(F.col("side") == side, F.col("labels")))
    both = paired.groupBy("year", "hs_code", "pair").agg(one(1).alias("built"), one(-1).alias("published"))
    changed = F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"built.{c}").alias("built"), F.col(f"published.{c}").alias("published")) for c in labels))
    lone = F.when(F.col("published").isNull(), "only built").when(F.col("built").isNull(), "only published")
    no_label = F.array(F.struct(*(F.lit(None).cast("string").alias(c) for c in ("column", "built", "published"))))
    lines = F.when(lone.isNull(), F.filter(changed, lambda c: ~c["built"].eqNullSafe(c["published"]))).otherwise(no_label)
    return both.select("year", "hs_code", F.coalesce(lone, F.lit("changed")).alias("difference"), F.inline(lines))


def built_vs_published_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between the masters built from landed pages and the published ones of the same years."""
    from hsledger.plans.tariff import build_commodity_master

    built, published = written(build_commodity_master(spark, tables_dir), "built"), read_table(spark, tables_dir, "published_masters")
    shared = built.select("year").intersect(published.select("year"))
    return master_differences(built.join(shared, "year", "left_semi"), published.join(shared, "year", "left_semi"))
