"""Reports over the published yearly commodity master (``hs_master``)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.functions.text import DEPTH_MARK, ustrip
from hsledger.operators.quality import MASTER_CHECK_COLUMNS, master_quality_report as quality_report
from hsledger.sources.tables import read_table, shared_dir, written

LABEL_COLUMNS = [f"level{d}" for d in range(6)]


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hs_master")


MASTER_QUALITY_REPORT_SQL = """
WITH m AS (SELECT * FROM hs_master),
d AS (
    SELECT *,
        length(level1) - length(ltrim(level1, '－')) AS d1, length(level2) - length(ltrim(level2, '－')) AS d2,
        length(level3) - length(ltrim(level3, '－')) AS d3, length(level4) - length(ltrim(level4, '－')) AS d4,
        length(level5) - length(ltrim(level5, '－')) AS d5
    FROM m
),
c AS (
    SELECT year,
        count(*) FILTER (WHERE section_no IS NULL) AS c1, count(*) FILTER (WHERE section_name IS NULL) AS c2,
        count(*) FILTER (WHERE chapter_no IS NULL) AS c3, count(*) FILTER (WHERE chapter_name IS NULL) AS c4,
        count(*) FILTER (WHERE hs_code IS NULL) AS c5, count(*) FILTER (WHERE level0 IS NULL) AS c6,
        count(*) FILTER (WHERE level1 IS NULL) AS c7, count(*) FILTER (WHERE level2 IS NULL) AS c8,
        count(*) FILTER (WHERE level3 IS NULL) AS c9, count(*) FILTER (WHERE level4 IS NULL) AS c10,
        count(*) FILTER (WHERE level5 IS NULL) AS c11, count(*) FILTER (WHERE unit2 IS NULL) AS c12,
        count(*) FILTER (WHERE level1 IS NOT NULL AND d1 <> 1) AS c13,
        count(*) FILTER (WHERE level2 IS NOT NULL AND d2 <> 2) AS c14,
        count(*) FILTER (WHERE level3 IS NOT NULL AND d3 <> 3) AS c15,
        count(*) FILTER (WHERE level4 IS NOT NULL AND d4 <> 4) AS c16,
        count(*) FILTER (WHERE level5 IS NOT NULL AND d5 <> 5) AS c17,
        count(*) FILTER (WHERE hs_code IS NULL OR NOT regexp_full_match(hs_code, '[0-9０-９]{9}')) AS c18,
        count(*) FILTER (WHERE level0 IS NULL AND coalesce(level1, level2, level3, level4, level5) IS NOT NULL) AS c19,
        count(*) FILTER (WHERE level1 IS NULL AND coalesce(level2, level3, level4, level5) IS NOT NULL) AS c20,
        count(*) FILTER (WHERE level2 IS NULL AND coalesce(level3, level4, level5) IS NOT NULL) AS c21,
        count(*) FILTER (WHERE level3 IS NULL AND coalesce(level4, level5) IS NOT NULL) AS c22,
        count(*) FILTER (WHERE level4 IS NULL AND level5 IS NOT NULL) AS c23
    FROM d GROUP BY year
)
SELECT year, pos AS check_pos, col AS "column", chk AS "check", cnt AS count FROM c,
LATERAL (VALUES
    (1, 'section_no', '欠損値', c1), (2, 'section_name', '欠損値', c2), (3, 'chapter_no', '欠損値', c3),
    (4, 'chapter_name', '欠損値', c4), (5, 'hs_code', '欠損値', c5), (6, 'level0', '欠損値', c6),
    (7, 'level1', '欠損値', c7), (8, 'level2', '欠損値', c8), (9, 'level3', '欠損値', c9),
    (10, 'level4', '欠損値', c10), (11, 'level5', '欠損値', c11), (12, 'unit2', '欠損値', c12),
    (13, 'level1', '-が1つではない', c13), (14, 'level2', '-が2つではない', c14), (15, 'level3', '-が3つではない', c15),
    (16, 'level4', '-が4つではない', c16), (17, 'level5', '-が5つではない', c17),
    (18, 'hs_code', '桁数が9桁ではない', c18),
    (19, 'level0', 'データ間抜け', c19), (20, 'level1', 'データ間抜け', c20), (21, 'level2', 'データ間抜け', c21),
    (22, 'level3', 'データ間抜け', c22), (23, 'level4', 'データ間抜け', c23)
) v(pos, col, chk, cnt)
"""


def master_quality_report(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The 23 data-quality counts of every year's master, also added to the check log at ``log_dir``.

    By default that is a new log under the shared checkpoint folder.
    """
    report = written(quality_report(_master(spark, tables_dir)), "quality-report")
    append_check_log(report, log_dir or shared_dir(spark, "check-log"))
    return report


def append_check_log(report: DataFrame, log_dir: str, run_ts: dt.datetime | None = None, prefix: str = "hs_check_log") -> DataFrame:
    """Append a quality report to the check log at ``log_dir``, partitioned by year and stamped with the run time.

    Each run adds rows under its own ``log_name`` (``<run stamp>_<prefix>_<year>``),
    so earlier logs stay as they were. Returns the stamped rows.
    """
    stamp = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    stamped = report.withColumns(
        {
            "run_ts": F.lit(stamp).cast("timestamp"),
            "log_name": F.concat(
                F.date_format(F.lit(stamp).cast("timestamp"), "yyyy-MM-dd_HH-mm-ss"),
                F.lit(f"_{prefix}_"),
                F.col("year").cast("string"),
            ),
        }
    )
    stamped.write.mode("append").partitionBy("year").parquet(os.path.join(log_dir))
    return stamped


CHECK_LOG_TREND_SQL = """
WITH l AS (SELECT DISTINCT * FROM check_logs),
r AS (SELECT year, run_at, lag(run_at) OVER (PARTITION BY year ORDER BY run_at) AS previous_run_at FROM (SELECT DISTINCT year, run_at FROM l)),
n AS (SELECT l.*, previous_run_at FROM l JOIN r USING (year, run_at) WHERE previous_run_at IS NOT NULL),
p AS (SELECT l.year, r.run_at, l."column", l."check", l.count, r.previous_run_at FROM l JOIN r ON r.year = l.year AND r.previous_run_at = l.run_at)
SELECT coalesce(n.year, p.year) AS year, coalesce(n.run_at, p.run_at) AS run_at, coalesce(n."column", p."column") AS "column",
       coalesce(n."check", p."check") AS "check", coalesce(n.previous_run_at, p.previous_run_at) AS previous_run_at,
       p.count AS previous_count, n.count AS count, n.count - p.count AS change,
       CASE sign(n.count - p.count) WHEN -1 THEN 'better' WHEN 1 THEN 'worse' WHEN 0 THEN 'same' END AS trend
FROM n FULL JOIN p ON (n.year, n.run_at, n."column", n."check") = (p.year, p.run_at, p."column", p."check")
"""


def check_log_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts of each check run beside those of the same year's run before, and whether the master got better or worse.

    A logged count stands for its own run and, as the previous count, for the
    next one. Grouped by run and check, the two meet without a join, and checks
    that only one of the runs holds keep a row.
    """
    logged = read_table(spark, tables_dir, "check_logs").distinct()
    runs, in_order = logged.select("year", "run_at").distinct(), Window.partitionBy("year").orderBy("run_at")
    runs = runs.withColumns({"previous_run_at": F.lag("run_at").over(in_order), "next_run_at": F.lead("run_at").over(in_order)})
    counts = logged.join(runs, ["year", "run_at"])
    no_count = F.lit(None).cast("bigint")
    here = counts.select("year", "run_at", "column", "check", "previous_run_at", no_count.alias("previous_count"), "count")
    later = counts.select("year", F.col("next_run_at").alias("run_at"), "column", "check", F.col("run_at").alias("previous_run_at"), F.col("count").alias("previous_count"), no_count.alias("count"))
    both = here.union(later).where("run_at IS NOT NULL AND previous_run_at IS NOT NULL")
    met = both.groupBy("year", "run_at", "column", "check", "previous_run_at").agg(F.max("previous_count").alias("previous_count"), F.max("count").alias("count"))
    change = F.col("count") - F.col("previous_count")
    trend = F.when(change < 0, "better").when(change > 0, "worse").when(change == 0, "same")
    return met.select("*", change.alias("change"), trend.alias("trend"))


HS_MASTER_DUPLICATE_CODES_SQL = """
WITH g AS (
    SELECT year, hs_code, count(*) AS n FROM hs_master
    GROUP BY year, section_no, section_name, chapter_no, chapter_name, hs_code,
             level0, level1, level2, level3, level4, level5, unit2
)
SELECT year, hs_code, sum(n) AS rows, count(*) AS distinct_rows FROM g
GROUP BY year, hs_code HAVING sum(n) > 1
"""


def hs_master_duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once in a year's master, with how many of those rows are distinct."""
    master = _master(spark, tables_dir)
    per_row = master.groupBy(*master.columns).agg(F.count(F.lit(1)).alias("n"))
    per_code = per_row.groupBy("year", "hs_code").agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_code.where(F.col("rows") > 1)


MASTER_CODE_CHANGES_SQL = """
WITH t AS (
    SELECT DISTINCT year, hs_code, level0, level1, level2, level3, level4, level5, unit2 FROM hs_master
),
s AS (
    SELECT year, hs_code,
           list_sort(list(struct_pack(a := coalesce(level0, '\x01'), b := coalesce(level1, '\x01'), c := coalesce(level2, '\x01'),
                                     d := coalesce(level3, '\x01'), e := coalesce(level4, '\x01'), f := coalesce(level5, '\x01'),
                                     g := coalesce(unit2, '\x01')))) AS tuples
    FROM t GROUP BY year, hs_code
),
y AS (SELECT DISTINCT year FROM hs_master),
pairs AS (SELECT y.year FROM y JOIN y p ON p.year = y.year - 1),
cur AS (SELECT s.* FROM s JOIN pairs USING (year)),
prev AS (SELECT s.year + 1 AS year, s.hs_code, s.tuples FROM s JOIN pairs ON pairs.year = s.year + 1)
SELECT coalesce(cur.year, prev.year) AS year, coalesce(cur.hs_code, prev.hs_code) AS hs_code,
       CASE WHEN prev.hs_code IS NULL THEN 'added' WHEN cur.hs_code IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM cur FULL JOIN prev ON cur.year = prev.year AND cur.hs_code = prev.hs_code
WHERE prev.hs_code IS NULL OR cur.hs_code IS NULL OR cur.tuples <> prev.tuples
"""


def master_code_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes added, removed or relabelled between each pair of consecutive master years.

    Each (year, code) is reduced to its sorted set of distinct label tuples,
    then one full outer join on (year, code) against the previous year's sets
    finds the differences. Only years whose previous year is present compare.
    """
    master = _master(spark, tables_dir)
    tuples = master.select("year", "hs_code", F.struct(*LABEL_COLUMNS, "unit2").alias("t")).distinct()
    sets = tuples.groupBy("year", "hs_code").agg(F.array_sort(F.collect_list("t")).alias("tuples"))
    years = master.select("year").distinct()
    pairs = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    cur = sets.join(pairs, "year")
    prev = sets.withColumn("year", F.col("year") + 1).join(pairs, "year").withColumnRenamed("tuples", "prev_tuples")
    both = cur.join(prev, ["year", "hs_code"], "full")
    change = (
        F.when(F.col("prev_tuples").isNull(), F.lit("added"))
        .when(F.col("tuples").isNull(), F.lit("removed"))
        .when(~F.col("tuples").eqNullSafe(F.col("prev_tuples")), F.lit("changed"))
    )
    return both.select("year", "hs_code", change.alias("change")).where(F.col("change").isNotNull())


MASTER_LABEL_PATHS_SQL = """
WITH l AS (
    SELECT year, hs_code,
           list_filter([trim(regexp_replace(level0, '^－+', ''), ' 　'),
                        trim(regexp_replace(level1, '^－+', ''), ' 　'),
                        trim(regexp_replace(level2, '^－+', ''), ' 　'),
                        trim(regexp_replace(level3, '^－+', ''), ' 　'),
                        trim(regexp_replace(level4, '^－+', ''), ' 　'),
                        trim(regexp_replace(level5, '^－+', ''), ' 　')], lambda x: x IS NOT NULL AND x <> '') AS parts
    FROM hs_master
)
SELECT year, hs_code, array_to_string(parts, ' > ') AS path FROM l
"""


def master_label_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A readable label path per master row: non-blank levels without their dashes, joined with ' > '."""
    master = _master(spark, tables_dir)
    parts = F.array(*[ustrip(F.regexp_replace(c, f"^{DEPTH_MARK}+", "")) for c in LABEL_COLUMNS])
    kept = F.filter(parts, lambda x: x.isNotNull() & (x != ""))
    return master.select("year", "hs_code", F.array_join(kept, " > ").alias("path"))


HIERARCHY_ROLLUP_SQL = """
WITH m AS (SELECT year, substr(hs_code, 1, 2) AS chapter, level0, hs_code FROM hs_master)
SELECT 'heading' AS grain, year, chapter, level0, count(DISTINCT hs_code) AS codes FROM m GROUP BY year, chapter, level0
UNION ALL
SELECT 'chapter', year, chapter, NULL, count(DISTINCT hs_code) FROM m GROUP BY year, chapter
UNION ALL
SELECT 'year', year, NULL, NULL, count(DISTINCT hs_code) FROM m GROUP BY year
"""


def hierarchy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct codes per (year, chapter, heading), with chapter and year subtotals, as one rollup."""
    master = _master(spark, tables_dir).select("year", F.substring("hs_code", 1, 2).alias("chapter"), "level0", "hs_code")
    rolled = master.rollup("year", "chapter", "level0").agg(
        F.countDistinct("hs_code").alias("codes"), F.grouping_id().alias("gid")
    )
    grain = F.when(F.col("gid") == 0, "heading").when(F.col("gid") == 1, "chapter").when(F.col("gid") == 3, "year")
    return rolled.select(grain.alias("grain"), "year", "chapter", "level0", "codes").where(F.col("grain").isNotNull())


__all__ = [
    "MASTER_CHECK_COLUMNS",
    "append_check_log",
    "hierarchy_rollup",
    "hs_master_duplicate_codes",
    "master_code_changes",
    "master_label_paths",
    "master_quality_report",
]
