"""Checks and lookups over the small dimension tables: catalog, month codes, chapter table, country regions.

These tables are tiny, but the same logic runs as plain aggregations and
generators, so it scales with them and needs no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.functions.text import chapter_key, is_whole_number, ustrip
from hsledger.operators import records as rec
from hsledger.sources.tables import read_table

# Chapters of the tariff schedule: 01 to 97; 77 is reserved and never used.
FIRST_CHAPTER = 1
LAST_CHAPTER = 97
RESERVED_CHAPTERS = (77,)


def schedule_chapters(spark: SparkSession) -> DataFrame:
    """One row per schedule chapter as two-digit text."""
    numbers = spark.range(FIRST_CHAPTER, LAST_CHAPTER + 1).where(~F.col("id").isin(*RESERVED_CHAPTERS))
    return numbers.select(F.format_string("%02d", F.col("id").cast("int")).alias("chapter"))


COUNTRY_REGION_CONFLICTS_SQL = """
SELECT country, count(*) AS rows,
       count(DISTINCT region) + max(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS regions
FROM country_regions GROUP BY country HAVING count(*) > 1
"""


def country_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries listed more than once in the country table, with how many distinct regions they get."""
    regions = read_table(spark, tables_dir, "country_regions")
    grouped = regions.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.countDistinct("region") + F.max(F.col("region").isNull().cast("int"))).cast("bigint").alias("regions"),
    )
    return grouped.where(F.col("rows") > 1)


CHAPTER_KEY_NORMALIZE_SQL = """
SELECT line_no,
       CASE WHEN regexp_full_match(chapter_no, '第[0-9０-９]+類')
            THEN printf('%02d', CAST(translate(regexp_extract(chapter_no, '第([0-9０-９]+)類', 1), '０１２３４５６７８９', '0123456789') AS HUGEINT))
            ELSE chapter_no END AS chapter_key
FROM chapter_sections
"""


def chapter_key_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-digit chapter key of every chapter-table line, from its chapter text."""
    lines = read_table(spark, tables_dir, "chapter_sections")
    return lines.select("line_no", chapter_key("chapter_no").alias("chapter_key"))


CHAPTER_TABLE_CONFLICTS_SQL = f"""
WITH k AS ({CHAPTER_KEY_NORMALIZE_SQL}),
rep AS (
    SELECT chapter_key, 'repeated' AS problem, count(*) AS lines, min(line_no) AS first_line
    FROM k GROUP BY chapter_key HAVING count(*) > 1
),
ch AS (SELECT lpad(CAST(i AS VARCHAR), 2, '0') AS chapter_key FROM range(1, 98) t(i) WHERE i <> 77)
SELECT * FROM rep
UNION ALL
SELECT chapter_key, 'missing', 0, CAST(NULL AS INTEGER) FROM ch
WHERE chapter_key NOT IN (SELECT chapter_key FROM k WHERE chapter_key IS NOT NULL)
"""


def chapter_table_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter keys listed on several lines (the first line wins) and schedule chapters with no line."""
    keys = read_table(spark, tables_dir, "chapter_sections").select("line_no", chapter_key("chapter_no").alias("chapter_key"))
    repeated = (
        keys.groupBy("chapter_key")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line"))
        .where(F.col("lines") > 1)
        .select("chapter_key", F.lit("repeated").alias("problem"), "lines", "first_line")
    )
    missing = (
        schedule_chapters(spark)
        .join(keys, F.col("chapter") == keys["chapter_key"], "left_anti")
        .select(
            F.col("chapter").alias("chapter_key"),
            F.lit("missing").alias("problem"),
            F.lit(0).cast("bigint").alias("lines"),
            F.lit(None).cast("int").alias("first_line"),
        )
    )
    return repeated.unionByName(missing)


CATALOG_YEAR_ANOMALIES_SQL = """
WITH p AS (
    SELECT dataset_id, kind, year,
           list_filter([
               CASE WHEN NOT regexp_full_match(trim(year), '[+-]?[0-9]+') THEN 'year_unreadable' END,
               CASE WHEN year <> trim(year) THEN 'year_padded' END,
               CASE WHEN kind <> upper(kind) THEN 'kind_case' END
           ], lambda x: x IS NOT NULL) AS l
    FROM dataset_catalog
)
SELECT dataset_id, kind, year, array_to_string(l, ',') AS problems FROM p WHERE len(l) > 0
"""


def catalog_year_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows the dataset selection would skip or misread, with their problems in a fixed order."""
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    problems = F.array(
        F.when(~is_whole_number("year"), F.lit("year_unreadable")),
        F.when(F.col("year") != ustrip("year"), F.lit("year_padded")),
        F.when(F.col("kind") != F.upper("kind"), F.lit("kind_case")),
    )
    listed = catalog.withColumn("problem_list", F.filter(problems, lambda p: p.isNotNull()))
    return listed.where(F.size("problem_list") > 0).select(
        "dataset_id", "kind", "year", F.array_join("problem_list", ",").alias("problems")
    )


MONTH_CODE_TABLE_SQL = """
SELECT CAST(month AS INTEGER) AS month, CAST(i AS INTEGER) AS position, trim(string_split(codes, ',')[i]) AS cat02_code
FROM month_codes, range(1, len(string_split(codes, ',')) + 1) t(i)
"""


def month_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per month and measure category code: position 1 is the amount code, 2 the quantity-2 code."""
    rows = rec.month_code_rows(read_table(spark, tables_dir, "month_codes"))
    return rows.select("month", F.col("position").cast("int"), "cat02_code")


SELECT_CATALOG_DATASETS_SQL = """
SELECT dataset_id, kind, CAST(trim(year) AS INTEGER) AS year, title FROM dataset_catalog
WHERE kind = 'HS' AND regexp_full_match(trim(year), '[+-]?[0-9]+')
"""


def select_catalog_datasets(spark: SparkSession, tables_dir: str, kind: str = "HS") -> DataFrame:
    """Catalog datasets of ``kind`` (case-sensitive) whose year reads as a whole number, year as an integer."""
    chosen = rec.selected_catalog(read_table(spark, tables_dir, "dataset_catalog"), kind)
    return chosen.select("dataset_id", "kind", F.col("year_int").alias("year"), "title")
