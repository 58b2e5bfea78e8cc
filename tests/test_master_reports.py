"""Master reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from hsledger.plans import master_reports as mr

from .conftest import assert_same_rows, duck_rows

CASES = [
    (mr.master_quality_report, mr.MASTER_QUALITY_REPORT_SQL),
    (mr.hs_master_duplicate_codes, mr.HS_MASTER_DUPLICATE_CODES_SQL),
    (mr.master_code_changes, mr.MASTER_CODE_CHANGES_SQL),
    (mr.master_label_paths, mr.MASTER_LABEL_PATHS_SQL),
    (mr.hierarchy_rollup, mr.HIERARCHY_ROLLUP_SQL),
]


@pytest.mark.parametrize("which", ["mid", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_master_report_matches_sql(spark, mid_dir, odd_dir, which, query, sql):
    tables_dir = mid_dir if which == "mid" else odd_dir
    assert_same_rows(query(spark, tables_dir), duck_rows(sql, tables_dir))


def test_quality_report_has_23_ordered_checks(spark, mid_dir, tmp_path):
    report = mr.master_quality_report(spark, mid_dir, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)).select(*report.columns), [tuple(r) for r in report.collect()])
    rows = report.where("year = 2017").orderBy("check_pos").collect()
    assert [r.check_pos for r in rows] == list(range(1, 24))
    assert [r.column for r in rows[:12]] == mr.MASTER_CHECK_COLUMNS
    assert rows[17].check == "桁数が9桁ではない" and rows[18].check == "データ間抜け"


def test_check_log_appends_runs(spark, tmp_path):
    import datetime as dt

    master = spark.createDataFrame(
        [(2020, "s", "s", "c", "c", "010100000", "A", None, None, None, None, None, "KG")],
        "year INT, section_no STRING, section_name STRING, chapter_no STRING, chapter_name STRING, hs_code STRING, "
        "level0 STRING, level1 STRING, level2 STRING, level3 STRING, level4 STRING, level5 STRING, unit2 STRING",
    )
    from hsledger.operators.quality import master_quality_report

    log = str(tmp_path / "log")
    mr.append_check_log(master_quality_report(master), log, dt.datetime(2025, 4, 22, 20, 31, 5))
    mr.append_check_log(master_quality_report(master), log, dt.datetime(2025, 4, 23, 8, 0, 0))
    back = spark.read.parquet(log)
    assert back.count() == 46
    names = sorted(r.log_name for r in back.select("log_name").distinct().collect())
    assert names == ["2025-04-22_20-31-05_hs_check_log_2020", "2025-04-23_08-00-00_hs_check_log_2020"]
