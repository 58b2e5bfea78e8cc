"""Data-quality checks of a commodity master: 23 counts per year.

Checks, in report order: null count of every master column (12); labels whose
dash depth differs from their level (levels 1-5); codes that are not exactly
nine decimal digits; hierarchy gaps, where a level is null while a deeper one
is set (levels 0-4). The report never rejects or alters the master.

All 23 counts are one aggregation per year (partial aggregation on the map
side, one small shuffle), unpivoted afterwards with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsledger.functions.text import depth

MASTER_CHECK_COLUMNS = [
    "section_no",
    "section_name",
    "chapter_no",
    "chapter_name",
    "hs_code",
    "level0",
    "level1",
    "level2",
    "level3",
    "level4",
    "level5",
    "unit2",
]

# Check names as the published check logs word them.
CHECK_NULL = "欠損値"
CHECK_DEPTH = "-が{d}つではない"
CHECK_CODE = "桁数が9桁ではない"
CHECK_GAP = "データ間抜け"

CODE_PATTERN = r"(?U)^\d{9}\z"


def quality_checks() -> list[tuple[str, str, F.Column]]:
    """(column, check, defect condition) for the 23 checks, in report order."""
    checks = [(c, CHECK_NULL, F.col(c).isNull()) for c in MASTER_CHECK_COLUMNS]
    for d in range(1, 6):
        c = f"level{d}"
        checks.append((c, CHECK_DEPTH.format(d=d), F.col(c).isNotNull() & (depth(c) != d)))
    checks.append(("hs_code", CHECK_CODE, ~F.coalesce(F.col("hs_code").rlike(CODE_PATTERN), F.lit(False))))
    for d in range(0, 5):
        deeper = F.coalesce(*[F.col(f"level{e}") for e in range(d + 1, 6)])
        checks.append((f"level{d}", CHECK_GAP, F.col(f"level{d}").isNull() & deeper.isNotNull()))
    return checks


def master_quality_report(master: DataFrame, group_by: str = "year") -> DataFrame:
    """``year``, ``check_pos`` (1-23), ``column``, ``check``, ``count`` for every year of ``master``."""
    checks = quality_checks()
    counts = master.groupBy(group_by).agg(
        *[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks, start=1)]
    )
    rows = ", ".join(
        f"{i}, '{column}', '{check}', c{i}" for i, (column, check, _) in enumerate(checks, start=1)
    )
    report = counts.selectExpr(group_by, f"stack({len(checks)}, {rows}) AS (check_pos, column, check, count)")
    return report.select(
        group_by,
        F.col("check_pos").cast("int"),
        "column",
        "check",
        F.col("count").cast("bigint"),
    )
