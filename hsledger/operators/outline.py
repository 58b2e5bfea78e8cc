"""Outline rows of tariff pages and their neighbour-based repairs.

A tariff page lists one outline row per ``tr``: heading code (``code6``, e.g.
``03.01`` or ``0301.11``), statistical suffix (``code3``), description, and two
units. Depth in the hierarchy is the number of leading full-width dashes of
the description. Pages often leave codes and descriptions blank where a
neighbouring row supplies them; the repairs below restore them.

Every repair is a window over one page ordered by ``row_pos``; they share one
partitioning, so a chain of repairs costs one shuffle and one sort. A page is
one chapter of one edition, so a window partition is bounded by the size of a
chapter's outline.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hsledger.functions.text import chapter_of_url, compose_code, depth, is_leaf
from hsledger.sources.tariff_html import html_table_rows, latest_good_pages

# Rows at the top of every page that hold titles and column headers, not outline rows.
FILLER_ROWS = 5

OUTLINE_CELLS = ["code6", "code3", "description", "unit1", "unit2"]

LEVELS = 6


@dataclass(frozen=True)
class ChapterProfile:
    """How one chapter's outline is repaired and flattened.

    ``max_depth``: rows this deep or deeper are dropped before any repair.
    ``code_repair``: 'neighbour' (borrow descriptions, repair heading codes from
    neighbours, back-fill suffixes) or 'forward_fill' (depth-1 heading codes
    from the row before). ``inherit_levels``: whether levels 1-4 are inherited
    by code prefix. ``fallback_levels``: levels whose ambiguous prefixes are
    re-keyed one character longer. ``level0_key_len``: header code length used
    to find level 0 (None: the header's whole code). ``asof_range``: an
    eight-digit key range in which level 4 is taken from the nearest lower
    header.
    """

    max_depth: int | None = None
    code_repair: str = "neighbour"
    inherit_levels: bool = True
    fallback_levels: tuple[int, ...] = (2, 3)
    level0_key_len: int | None = None
    drop_blank_level0: bool = False
    asof_range: tuple[int, int] | None = None


# The schedule's chapter rules: chapter 72 goes one level finer than the
# master keeps and has ambiguous level-1 headings; chapter 80 leaves most
# heading codes blank and is only inherited at level 0.
DEFAULT_PROFILE = ChapterProfile()
CHAPTER_PROFILES = {
    "72": ChapterProfile(max_depth=6, fallback_levels=(1, 2, 3), asof_range=(72149000, 72150000)),
    "80": ChapterProfile(
        code_repair="forward_fill",
        inherit_levels=False,
        fallback_levels=(),
        level0_key_len=4,
        drop_blank_level0=True,
    ),
}


def profile_value(attr: str, chapter: Column | None = None) -> Column:
    """A column giving ``attr`` of the row's chapter profile."""
    chapter = F.col("chapter") if chapter is None else chapter
    expr = F.lit(getattr(DEFAULT_PROFILE, attr))
    for ch, prof in CHAPTER_PROFILES.items():
        value = getattr(prof, attr)
        if value != getattr(DEFAULT_PROFILE, attr):
            expr = F.when(chapter == ch, F.lit(value)).otherwise(expr)
    return expr


def page_window() -> Window:
    return Window.partitionBy("url").orderBy("row_pos")


def extract_outline_rows(pages: DataFrame) -> DataFrame:
    """Outline rows of the latest good fetch of every page.

    Skips the filler rows, keeps the first five cells (a missing cell is null,
    further cells are ignored) and drops chapter and section captions: rows
    with both codes blank whose description starts with '第'.
    """
    rows = html_table_rows(latest_good_pages(pages)).where(F.col("row_pos") >= FILLER_ROWS)
    cells = rows.select(
        "url",
        chapter_of_url("url").alias("chapter"),
        "row_pos",
        *[F.get("cells", i).alias(name) for i, name in enumerate(OUTLINE_CELLS)],
    )
    caption = (F.col("code6") == "") & (F.col("code3") == "") & F.col("description").startswith("第")
    return cells.where(~F.coalesce(caption, F.lit(False)))


def depth_cap(rows: DataFrame) -> DataFrame:
    """Drop rows at or below the chapter's depth cap (chapter 72: six or more dashes)."""
    cap = profile_value("max_depth")
    return rows.where(cap.isNull() | F.coalesce(depth("description") < cap, F.lit(True)))


def borrow_next_description(rows: DataFrame) -> DataFrame:
    """``description_fixed``: a coded row with a blank description takes the next row's description.

    The next row keeps its own; the last row of a page keeps its own.
    """
    w = page_window()
    nxt = F.lead("description").over(w)
    has_next = F.lead("row_pos").over(w).isNotNull()
    borrow = (F.col("code6") != "") & (F.col("description") == "") & has_next
    return rows.withColumn("description_fixed", F.when(F.coalesce(borrow, F.lit(False)), nxt).otherwise(F.col("description")))


def repair_heading_codes(rows: DataFrame) -> DataFrame:
    """``code6_fixed``: blank heading codes repaired from neighbouring rows.

    Each row gets a seed, first matching rule: its own non-blank code; '' at
    depth 0; at depth 1, when the next row is deeper, the next row's code (even
    blank); otherwise none. A row takes the seed of the nearest row at or
    before it that has one, '' if none, so a blank depth-0 row blocks earlier
    codes. Depths are those of the extracted descriptions.
    """
    w = page_window()
    d = depth("description")
    nxt_depth = F.lead(depth("description")).over(w)
    nxt_code = F.lead("code6").over(w)
    seed = (
        F.when(F.col("code6") != "", F.struct(F.col("code6").alias("v")))
        .when(d == 0, F.struct(F.lit("").alias("v")))
        .when((d == 1) & (nxt_depth >= 2), F.struct(nxt_code.alias("v")))
    )
    seeded = rows.withColumn("_seed", seed)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = F.last("_seed", ignorenulls=True).over(upto)
    return seeded.withColumn("code6_fixed", F.when(filled.isNull(), F.lit("")).otherwise(filled["v"])).drop("_seed")


def backfill_stat_suffix(rows: DataFrame, depth_col: str = "depth_fixed") -> DataFrame:
    """``code3_fixed``: blank suffixes filled from the next row in three passes, depth 4, then 3, then 2.

    Each pass reads the next row's value as it stood at the start of the pass,
    so a value climbs at most one row per pass; the last row of a page stays blank.
    """
    w = page_window()
    current = rows.withColumn("code3_fixed", F.col("code3"))
    has_next = F.lead("row_pos").over(w).isNotNull()
    for level in (4, 3, 2):
        take = (F.col(depth_col) == level) & (F.col("code3_fixed") == "") & has_next
        current = current.withColumn(
            "code3_fixed",
            F.when(F.coalesce(take, F.lit(False)), F.lead("code3_fixed").over(w)).otherwise(F.col("code3_fixed")),
        )
    return current


def forward_fill_heading_codes(rows: DataFrame) -> DataFrame:
    """``code6_fixed`` for forward-fill chapters: a blank depth-1 heading code takes the previous row's filled code.

    Other rows keep their code; a blank depth-1 first row stays blank.
    """
    w = page_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fill_me = F.coalesce((depth("description") == 1) & (F.col("code6") == ""), F.lit(False))
    seed = F.when(~fill_me, F.struct(F.col("code6").alias("v")))
    filled = F.last(seed, ignorenulls=True).over(w)
    return rows.withColumn("code6_fixed", F.when(filled.isNull(), F.lit("")).otherwise(filled["v"]))


def repaired_outline(rows: DataFrame) -> DataFrame:
    """Apply the chapter's repairs to extracted outline rows.

    Adds ``description_fixed``, ``code6_fixed``, ``code3_fixed``, ``depth``
    (of the fixed description), ``hs_code`` and ``is_leaf``. Neighbour-repair
    chapters are capped in depth first; forward-fill chapters keep descriptions
    and suffixes as extracted.
    """
    capped = depth_cap(rows)
    neighbour = profile_value("code_repair") == "neighbour"
    w = page_window()
    # Both repair families are computed over the same page window, then the
    # chapter's profile picks one, so all pages run in one plan.
    nxt_desc = F.lead("description").over(w)
    has_next = F.lead("row_pos").over(w).isNotNull()
    borrow = neighbour & (F.col("code6") != "") & (F.col("description") == "") & has_next
    step = capped.withColumn(
        "description_fixed", F.when(F.coalesce(borrow, F.lit(False)), nxt_desc).otherwise(F.col("description"))
    )
    step = repair_heading_codes(step).withColumnRenamed("code6_fixed", "_code6_neighbour")
    step = forward_fill_heading_codes(step).withColumnRenamed("code6_fixed", "_code6_forward")
    step = step.withColumn("code6_fixed", F.when(neighbour, F.col("_code6_neighbour")).otherwise(F.col("_code6_forward")))
    step = step.withColumn("depth_fixed", depth("description_fixed"))
    step = backfill_stat_suffix(step).withColumn(
        "code3_fixed", F.when(neighbour, F.col("code3_fixed")).otherwise(F.col("code3"))
    )
    return step.drop("_code6_neighbour", "_code6_forward").withColumns(
        {
            "depth": F.col("depth_fixed"),
            "hs_code": compose_code("code6_fixed", "code3_fixed"),
            "is_leaf": is_leaf("unit2"),
        }
    ).drop("depth_fixed")


def spread_levels(rows: DataFrame, description: str = "description_fixed", depth_col: str = "depth") -> DataFrame:
    """``level0`` .. ``level5``: the description, dashes kept, in the column of its depth; others null."""
    return rows.withColumns(
        {f"level{d}": F.when(F.col(depth_col) == d, F.col(description)) for d in range(LEVELS)}
    )
