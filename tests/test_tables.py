"""Stored tables: what stays, what is removed, and which are finished."""

from __future__ import annotations

import os

import pytest

from hsledger.sources.tables import checkpoint_base, finished_table, passing_tables, results_only, written


def folders(spark):
    return set(os.listdir(checkpoint_base(spark)))


def test_only_results_stay(spark):
    before = folders(spark)

    def build():
        numbers = written(spark.range(10), "numbers")
        inner = results_only(spark, lambda: (written(numbers.where("id > 2"), "large").where("id < 5"),), "inner")[0]
        return numbers.where("id % 2 = 0"), inner

    even, middle = results_only(spark, build, "result")
    assert len(folders(spark) - before) == 2
    assert sorted(r.id for r in even.collect()) == [0, 2, 4, 6, 8]
    assert sorted(r.id for r in middle.collect()) == [3, 4]


def test_tables_go_after_an_error_and_stay_outside_of_a_scope(spark):
    before = folders(spark)
    with pytest.raises(RuntimeError), passing_tables(spark):
        written(spark.range(3), "numbers")
        raise RuntimeError
    assert folders(spark) == before
    written(spark.range(3), "numbers")
    assert len(folders(spark) - before) == 1


def test_only_finished_tables_are_found(spark, tmp_path):
    assert finished_table(spark, str(tmp_path / "none")) is None
    (tmp_path / "cut-off").mkdir()
    assert finished_table(spark, str(tmp_path)) is None
    spark.range(3).write.parquet(str(tmp_path / "whole"))
    assert spark.read.parquet(finished_table(spark, str(tmp_path))).count() == 3
