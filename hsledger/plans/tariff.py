"""Tariff-schedule jobs: from landed HTML pages to a yearly commodity master.

The steps are exposed one by one (extraction, repairs, header tables,
inheritance) so each can be inspected, and composed into the flatteners and
``build_commodity_master``. All pages of all editions run in one plan: page
URLs partition the windows and joins, and chapter rules are column
expressions chosen by the page's chapter, not separate code paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.functions.text import chapter_key, chapter_of_url, compose_code, depth, is_leaf
from hsledger.operators import hierarchy as hier
from hsledger.operators import outline as ol
from hsledger.plans.dimensions import CHAPTER_KEY_NORMALIZE_SQL
from hsledger.sources.tables import durable, read_table

# Schedule editions (year, month) that the page manifest asks for, and the folder every page path hangs off.
EDITIONS = ((2010, 1), (2017, 4), (2020, 1), (2022, 1), (2024, 7))
SCHEDULE_BASE_URL = "https://schedule.example.invalid/exp/"

# The first year whose page paths are known.
FIRST_YEAR = 2010

ASOF_CHAPTER = "72"
FORWARD_FILL_CHAPTER = "80"


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tariff_pages")


def outline_rows(spark: SparkSession, tables_dir: str, chapters: Column | None = None) -> DataFrame:
    """Outline rows of the landed pages; ``chapters`` is a condition on ``chapter`` that pages must meet to be parsed."""
    pages = _pages(spark, tables_dir)
    if chapters is not None:
        pages = pages.withColumn("chapter", chapter_of_url("url")).where(chapters).drop("chapter")
    return ol.extract_outline_rows(pages)


def extract_outline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline rows of every landed page: latest good fetch, rows after the fillers, five cells, captions dropped."""
    return outline_rows(spark, tables_dir).select("url", "chapter", "row_pos", *ol.OUTLINE_CELLS)


def description_depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per page and dash depth, skipping rows without a description."""
    rows = outline_rows(spark, tables_dir).where(F.col("description").isNotNull())
    return rows.groupBy("url", depth("description").alias("depth")).agg(F.count(F.lit(1)).alias("rows"))


def compose_hs_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw commodity code of every outline row: heading code and suffix joined, dots removed, before repairs."""
    rows = outline_rows(spark, tables_dir)
    return rows.select("url", "row_pos", compose_code("code6", "code3").alias("hs_code"))


def leaf_header_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each outline row is a leaf (has a second unit; a null unit counts) or a header."""
    return outline_rows(spark, tables_dir).select("url", "row_pos", is_leaf("unit2").alias("is_leaf"))


def depth_cap_ch72(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter-72 outline rows shallower than six dashes, with their cells and original positions."""
    rows = outline_rows(spark, tables_dir, F.col("url").endswith(f"_{ASOF_CHAPTER}.htm"))
    return ol.depth_cap(rows).select("url", "row_pos", *ol.OUTLINE_CELLS)


def _neighbour_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outline rows of the pages repaired from neighbours, already depth-capped."""
    rows = outline_rows(spark, tables_dir)
    rows = rows.where(~F.coalesce(F.col("chapter") == FORWARD_FILL_CHAPTER, F.lit(False)))
    return ol.depth_cap(rows)


def borrow_next_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank descriptions of coded rows filled from the next row."""
    fixed = ol.borrow_next_description(_neighbour_pages(spark, tables_dir))
    return fixed.select("url", "row_pos", "description_fixed")


def repair_heading_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank heading codes repaired from neighbouring rows; blank depth-0 rows are barriers."""
    fixed = ol.repair_heading_codes(_neighbour_pages(spark, tables_dir))
    return fixed.select("url", "row_pos", "code6_fixed")


def backfill_stat_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank suffixes of header rows filled from the following row in three passes by depth."""
    rows = ol.borrow_next_description(_neighbour_pages(spark, tables_dir))
    rows = rows.withColumn("depth_fixed", depth("description_fixed"))
    return ol.backfill_stat_suffix(rows).select("url", "row_pos", "code3_fixed")


def forward_fill_codes_ch80(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On chapter-80 pages, blank depth-1 heading codes take the previous row's filled code."""
    rows = outline_rows(spark, tables_dir, F.col("url").endswith(f"_{FORWARD_FILL_CHAPTER}.htm"))
    return ol.forward_fill_heading_codes(rows).select("url", "row_pos", "code6_fixed")


def spread_levels_by_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each outline row's description placed in the level column of its depth.

    Descriptions are those after the borrow repair on neighbour-repaired pages
    and as extracted elsewhere; rows removed by the depth cap keep their own
    description (and, being too deep, fill no level).
    """
    rows = outline_rows(spark, tables_dir)
    borrowed = ol.borrow_next_description(_neighbour_pages(spark, tables_dir)).select(
        "url", "row_pos", F.lit(True).alias("_fixed"), "description_fixed"
    )
    joined = rows.join(borrowed, ["url", "row_pos"], "left").withColumn(
        "description_fixed", F.when(F.col("_fixed"), F.col("description_fixed")).otherwise(F.col("description"))
    )
    spread = ol.spread_levels(joined.withColumn("depth", depth("description_fixed")))
    return spread.select("url", "row_pos", *[f"level{d}" for d in range(ol.LEVELS)])


def repaired_outline(spark: SparkSession, tables_dir: str, chapters: Column | None = None) -> DataFrame:
    """The repaired outline of the landed pages, materialised once because several branches read it."""
    return durable(ol.repaired_outline(outline_rows(spark, tables_dir, chapters)))


def header_lookup_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page and level, header labels keyed by the code prefix leaves inherit through."""
    table = hier.header_lookup_tables(repaired_outline(spark, tables_dir))
    return table.select("url", "chapter", "level", "key", "label", "row_pos", "key_rows")


def ambiguous_header_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header prefixes that several headers of a page share; they send leaves to the fallback table.

    ``labels`` counts distinct labels; a key with one label is still ambiguous
    for levels 1-3, where every copy of a repeated key moves to the fallback.
    """
    table = hier.header_lookup_tables(repaired_outline(spark, tables_dir)).where(F.col("key_rows") > 1)
    return table.groupBy("url", "chapter", "level", "key").agg(
        F.count(F.lit(1)).alias("headers"),
        F.countDistinct("label").alias("labels"),
        F.array_sort(F.collect_set("label")).alias("label_set"),
    )


def fallback_prefix_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers of ambiguous prefixes re-keyed one character longer."""
    table = hier.fallback_prefix_table(hier.header_lookup_tables(repaired_outline(spark, tables_dir)))
    return table.select("url", "chapter", "level", F.col("key").alias("ambiguous_key"), "fallback_key", "label", "row_pos")


def inherit_levels_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves with their null levels 1-4 (and level 0) filled from headers sharing their code prefix."""
    leaves = hier.inherit_levels(repaired_outline(spark, tables_dir))
    return leaves.select("url", "chapter", "row_pos", "hs_code", *hier.MASTER_LEVELS)


def inherit_level0(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves with their level 0 as inherited from the heading matched by the leaf's first four characters."""
    leaves = hier.inherit_levels(repaired_outline(spark, tables_dir))
    return leaves.select("url", "chapter", "row_pos", "hs_code", "level0")


def asof_level4_ch72(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter-72 leaves after the bounded as-of lookup of level 4."""
    outline = repaired_outline(spark, tables_dir, F.col("chapter") == ASOF_CHAPTER)
    leaves = hier.asof_level4(hier.inherit_levels(outline), outline)
    return leaves.select("url", "row_pos", "hs_code", "level4", "level5")


def dense_key_spine_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,001 eight-digit keys of the chapter-72 range per page, with depth-4 labels carried forward."""
    outline = repaired_outline(spark, tables_dir, F.col("chapter") == ASOF_CHAPTER)
    return hier.dense_key_spine(outline)


def _flatten_where(spark: SparkSession, tables_dir: str, chapters: Column) -> DataFrame:
    return hier.flatten_outline(repaired_outline(spark, tables_dir, chapters))


def flatten_general_chapter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows of every landed ordinary-chapter page."""
    special = F.col("chapter").isin(*ol.CHAPTER_PROFILES.keys())
    return _flatten_where(spark, tables_dir, ~F.coalesce(special, F.lit(False)))


def flatten_chapter_72(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows of every landed chapter-72 page."""
    return _flatten_where(spark, tables_dir, F.col("chapter") == ASOF_CHAPTER)


def flatten_chapter_80(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master rows of every landed chapter-80 page."""
    flat = _flatten_where(spark, tables_dir, F.col("chapter") == FORWARD_FILL_CHAPTER)
    return flat.select("url", "row_pos", "hs_code", *hier.MASTER_LEVELS, "unit2")


CHAPTER_COLUMNS = ["section_no", "section_name", "chapter_no", "chapter_name"]


def first_chapter_lines(chapters: DataFrame) -> DataFrame:
    """One chapter-table line per two-digit chapter key: the one with the smallest line number."""
    keyed = chapters.withColumn("chapter", chapter_key("chapter_no"))
    first = keyed.groupBy("chapter").agg(F.min_by(F.struct(*CHAPTER_COLUMNS), "line_no").alias("c"))
    return first.select("chapter", "c.*")


ATTACH_CHAPTER_SECTIONS_SQL = f"""
WITH p AS (
    SELECT DISTINCT url, nullif(regexp_extract(url, '(.{{2}})\\.htm', 1), '') AS chapter FROM tariff_pages WHERE status = 200
),
k AS (SELECT c.*, n.chapter_key FROM chapter_sections c JOIN ({CHAPTER_KEY_NORMALIZE_SQL}) n USING (line_no)),
f AS (SELECT *, row_number() OVER (PARTITION BY chapter_key ORDER BY line_no) AS r FROM k)
SELECT p.url, p.chapter, f.section_no, f.section_name, f.chapter_no, f.chapter_name
FROM p LEFT JOIN f ON f.chapter_key = p.chapter AND f.r = 1
"""


def attach_chapter_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section and chapter names of every landed page, from the first matching line of the chapter table."""
    pages = _pages(spark, tables_dir).where(F.col("status") == 200).select("url").distinct()
    pages = pages.withColumn("chapter", chapter_of_url("url"))
    lines = first_chapter_lines(read_table(spark, tables_dir, "chapter_sections"))
    return pages.join(lines, "chapter", "left").select("url", "chapter", *CHAPTER_COLUMNS)


def page_path(year, month, chapter):
    """The page path of a chapter in an edition, by the era rules of the schedule's site."""
    y = year.cast("string")
    mm = F.format_string("%02d", month)
    page = F.concat(F.lit("data/print_j_"), chapter, F.lit(".htm"))
    return (
        F.when(year >= 2022, F.concat(y, F.lit("_"), mm, F.lit("_01/"), page))
        .when(year >= 2020, F.concat(y, F.when(month == 4, F.lit("_4/")).otherwise(F.lit("_1/")), page))
        .when(year >= 2017, F.concat(y, F.when(month == 4, F.lit("_4/")).otherwise(F.lit("/")), page))
        .when(year == 2016, F.concat(y, F.lit("/"), page))
        .when(year >= 2010, F.concat(y, F.lit("/data/print_e"), y, F.lit("01j_"), chapter, F.lit(".htm")))
    )


def edition_manifest(spark: SparkSession, editions=EDITIONS, base_url: str = SCHEDULE_BASE_URL) -> DataFrame:
    """Every chapter page each edition needs: ``year``, ``month``, ``chapter``, ``url``.

    Listed editions must be of 2010 or later, the first year whose page paths are known.
    """
    if not isinstance(editions, DataFrame) and any(year < FIRST_YEAR for year, _ in editions):
        raise ValueError(f"schedule pages are known from {FIRST_YEAR} on")
    eds = editions if isinstance(editions, DataFrame) else spark.createDataFrame(list(editions), "year INT, month INT")
    chapters = F.transform(
        F.filter(F.sequence(F.lit(1), F.lit(97)), lambda c: c != 77), lambda c: F.format_string("%02d", c)
    )
    manifest = eds.select("year", "month", F.explode(chapters).alias("chapter"))
    return manifest.withColumn("url", F.concat(F.lit(base_url), page_path(F.col("year"), F.col("month"), F.col("chapter"))))


def landed_editions(pages: DataFrame, base_url: str = SCHEDULE_BASE_URL) -> DataFrame:
    """``year`` and ``month`` of every edition that a landed page's folder names; a folder without a month is January's."""
    folder = F.when(F.startswith("url", F.lit(base_url)), F.substring("url", len(base_url) + 1, 7))
    month = F.regexp_extract(folder, r"^[0-9]{4}_([0-9]+)", 1)
    editions = pages.where(folder.rlike("^[0-9]{4}[_/]")).select(
        F.substring(folder, 1, 4).cast("int").alias("year"), F.when(month == "", 1).otherwise(month.try_cast("int")).alias("month")
    )
    return editions.distinct()


def edition_page_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chapter pages each edition needs, whether a good fetch of each was landed, and when."""
    good = (
        _pages(spark, tables_dir)
        .where(F.col("status") == 200)
        .groupBy("url")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    manifest = edition_manifest(spark)
    joined = manifest.join(good, "url", "left")
    return joined.select("year", "month", "chapter", "url", F.col("fetched_at").isNotNull().alias("landed"), "fetched_at")


def edition_missing_chapters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schedule edition, how many and which chapter pages have no good landed fetch."""
    return editions_missing_chapters(edition_page_manifest(spark, tables_dir))


def editions_missing_chapters(manifest: DataFrame) -> DataFrame:
    """Per edition, the chapters without a good landed page (complete editions have no row)."""
    missing = manifest.where(~F.col("landed"))
    return missing.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("missing"), F.array_sort(F.collect_list("chapter")).alias("chapters")
    )


def page_fetch_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page URL: fetch attempts, failures, whether a good copy exists, the latest status, and whether good copies differ."""
    pages = _pages(spark, tables_dir)
    good = F.col("status") == 200
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~good).alias("failed"),
        F.max(good).alias("good"),
        F.max_by("status", "fetched_at").alias("latest_status"),
        F.max(F.when(good, F.col("fetched_at"))).alias("latest_good_at"),
        (F.countDistinct(F.when(good, F.sha2(F.col("content"), 256))) > 1).alias("copies_differ"),
    )


def build_commodity_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly nine-digit commodity master of every landed edition.

    Editions are read off the landed pages' folders, so a new one needs no setting; each leaf gets
    its six levels and its chapter's section and chapter names (first line of
    the chapter table; none gives nulls). ``url`` and ``row_pos`` keep the
    page order for export.
    """
    landed = _pages(spark, tables_dir)
    manifest = edition_manifest(spark, landed_editions(landed)).select("year", "month", "url")
    pages = landed.join(manifest.select("url"), "url", "left_semi")
    outline = durable(ol.repaired_outline(ol.extract_outline_rows(pages)))
    flat = hier.flatten_outline(outline)
    with_edition = flat.join(manifest, "url")
    lines = first_chapter_lines(read_table(spark, tables_dir, "chapter_sections"))
    master = with_edition.join(lines, "chapter", "left")
    return master.select(
        "year", "month", *CHAPTER_COLUMNS, "hs_code", *hier.MASTER_LEVELS, "unit2", "url", "row_pos"
    )
