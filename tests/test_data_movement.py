"""What the reports over all landed records move between tasks and store on the way."""

from __future__ import annotations

import os
import re
from hsledger.plans import deliveries, reconciliation, record_audits
from hsledger.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _dealt_by(df):
    """The columns by which each shuffle of the plan deals its rows."""
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(df))


def test_duplicate_report_moves_no_record_texts(spark, small_dir):
    dealt = _dealt_by(record_audits.duplicate_record_report(spark, small_dir))
    assert dealt and not any("cat01_code" in columns for columns in dealt)


def test_feeds_are_compared_without_moving_record_texts(spark, small_dir):
    dealt = _dealt_by(reconciliation.response_vs_record_reconciliation(spark, small_dir))
    assert dealt and not any("cat01_code" in columns for columns in dealt)


def test_delivery_report_moves_no_key_texts(spark, small_dir):
    dealt = _dealt_by(deliveries.delivery_report(read_table(spark, small_dir, "stat_records")))
    assert dealt and not any("cat01_code" in columns for columns in dealt)


def test_restated_periods_builds_sets_only_after_dealing_by_key(spark, small_dir):
    plan = _plan(record_audits.restated_periods(spark, small_dir))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
