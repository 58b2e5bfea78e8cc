"""Inputs at the edge of what the readers and reports accept: long fields, odd cursors, line ends, time zones, new editions."""

from __future__ import annotations

import datetime as dt

import pytest

from hsledger.functions.text import chapter_key
from hsledger.plans import record_audits, tariff


def test_final_line_feed_is_no_part_of_a_chapter(spark):
    rows = spark.createDataFrame([("第3類",), ("第3類\n",)], "c string").select(chapter_key("c").alias("k")).collect()
    assert [r.k for r in rows] == ["03", "第3類\n"]


def test_lateness_does_not_follow_the_session_time_zone(spark, mid_dir):
    report = lambda: {(r.fetch_id, r.year, r.month, r.days_late) for r in record_audits.late_fetch_report(spark, mid_dir).collect()}
    utc = report()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert report() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_new_editions_are_found_by_their_folders(spark):
    base = tariff.SCHEDULE_BASE_URL
    urls = ["2010/data/print_e201001j_01.htm", "2017_4/data/print_j_01.htm", "2025_04_01/data/print_j_02.htm", "about.htm"]
    pages = spark.createDataFrame([(base + u, dt.datetime(2025, 5, 1)) for u in urls], "url string, fetched_at timestamp")
    editions = tariff.landed_editions(pages)
    assert {tuple(r) for r in editions.collect()} == {(2010, 1), (2017, 4), (2025, 4)}
    assert tariff.edition_manifest(spark, editions).join(pages, "url").count() == 3
