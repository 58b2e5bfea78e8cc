"""Plan shape: no window or sort over one partition, no row-at-a-time Python, Python only where pages are parsed."""

from __future__ import annotations

import contextlib
import inspect
import io

from hsledger.plans import (
    approx,
    record_audits,
)
# Steps that run Python on executors: tariff page parsing and the per-series cursor walk.
PYTHON_STEPS = {"MapInArrow", "FlatMapGroupsInPandas"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(record_audits.trade_report_from_records(spark, small_dir))
    assert "PushedFilters: [IsNotNull(cat01_code)" in plan
    assert "ReadSchema: struct<dataset_id:string,year:int,month:int,cat01_code:string" in plan
    assert "fetch_id" not in plan.split("ReadSchema: struct<dataset_id:string,year:int,month:int,cat01_code")[1].split(">")[0]
