"""Label history and completed labels on small masters written out here."""

from __future__ import annotations

import pytest

from hsledger.operators.records import MASTER_LABEL_COLUMNS
from hsledger.plans.master_history import complete_trade_master, completed_labels, label_history
from hsledger.sources.tables import table_path

SCHEMA = "year INT, hs_code STRING, " + ", ".join(f"{c} STRING" for c in MASTER_LABEL_COLUMNS)


@pytest.fixture
def master(spark):
    def make(*rows):
        return spark.createDataFrame([(year, code, *(labels.get(c) for c in MASTER_LABEL_COLUMNS)) for year, code, labels in rows], SCHEMA)

    return make


def test_history_splits_runs_and_marks_ambiguous_years(master):
    a, b = {"level0": "A"}, {"level0": "B"}
    rows = master((2015, "1", a), (2016, "1", a), (2016, "1", a), (2017, "1", b), (2018, "1", a), (2018, "1", b), (2020, "1", a), (2020, "2", {}))
    found = {(r.hs_code, r.level0, r.valid_from, r.valid_to, r.is_current, r.is_ambiguous) for r in label_history(rows).collect()}
    assert found == {
        ("1", "A", 2015, 2016, False, False),
        ("1", "B", 2017, 2018, False, True),
        ("1", "A", 2018, 2018, False, True),
        ("1", "A", 2020, 2020, True, False),
        ("2", None, 2020, 2020, True, False),
    }


def test_history_of_an_empty_master_is_empty(master, spark):
    assert label_history(spark.createDataFrame([], SCHEMA)).count() == 0


def test_gaps_take_labels_that_neighbouring_codes_agree_on(master):
    rows = master(
        (2020, "010121000", {"level0": "horses", "level1": "live", "level2": "bred"}),
        (2020, "010121100", {"level2": "bred", "level3": "male"}),
        (2020, "010129000", {"level0": "horses", "level1": "other", "level2": "x"}),
        (2020, "010129000", {"level0": "asses", "level1": "other", "level2": "x"}),
        (2021, "010121100", {"level2": "bred"}),
    )
    found = {(r.year, r.hs_code): r for r in completed_labels(rows).collect()}
    gap = found[2020, "010121100"]
    # Codes under 0101 disagree on level 0; those under 01012 disagree on level 1.
    assert (gap.level0, gap.level1, gap.level2, gap.filled_levels) == (None, None, "bred", None)
    assert found[2020, "010129000"].level0 is None and found[2020, "010129000"].level1 == "other"
    assert found[2021, "010121100"].level0 is None
    agreed = completed_labels(rows.where("hs_code != '010129000'")).where("year = 2020 AND hs_code = '010121100'").first()
    assert (agreed.level0, agreed.level1, agreed.filled_levels) == ("horses", "live", 2)


def test_labels_come_from_the_nearest_year_and_the_earlier_of_two(spark, master, tmp_path):
    rows = [(y, "010121000", {"level0": str(y)}) for y in (2014, 2016, 2020)]
    master(*rows).write.parquet(table_path(str(tmp_path), "hs_master"))
    traded = [(2015, "010121000"), (2015, "010121000"), (2019, "010121000"), (2019, "999999999"), (2019, "0101"), (2019, None)]
    spark.createDataFrame(traded, "year INT, cat01_code STRING").write.parquet(table_path(str(tmp_path), "stat_records"))
    found = {(r.year, r.hs_code, r.label_year, r.level0, r.filled_levels) for r in complete_trade_master(spark, str(tmp_path)).collect()}
    assert found == {(2015, "010121000", 2014, "2014", 0), (2019, "010121000", 2020, "2020", 0), (2019, "999999999", None, None, 0)}
