"""Published outputs: the master release, the monthly trade files, and comparisons between feeds and masters."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from hsledger.operators.records import RECORD_COLUMNS
from hsledger.plans import master_release, reconciliation
from hsledger.plans.record_audits import CURRENT_TRADE_SQL, LATEST_FETCH_UPSERT_SQL, TRADE_REPORT_FROM_RECORDS_SQL
from hsledger.sources.tables import read_table
from hsledger.sources.tariff_html import page_rows

from .conftest import assert_same_rows


def changed_tables(tables_dir, dest, **tables):
    """A tables folder with some tables replaced and links to all others."""
    os.makedirs(dest)
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        if name in tables:
            tables[name].coalesce(1).write.parquet(os.path.join(dest, "files", name))
            path = glob.glob(os.path.join(dest, "files", name, "*.parquet"))[0]
        os.symlink(path, os.path.join(dest, f"{name}.parquet"))
    return str(dest)


def csv_files(folder):
    """The rows of every CSV file below ``folder`` by the folder it lies in."""
    found = {}
    for path in glob.glob(os.path.join(folder, "**", "*.csv"), recursive=True):
        with open(path, encoding="utf-8", newline="") as file:
            assert os.path.dirname(path) not in found
            found[os.path.dirname(path)] = list(csv.DictReader(file))
    return found


def model_pages(tables_dir):
    """(url, year, chapter, master rows, rejected rows) of every Japanese chapter page, from its latest good fetch."""
    latest = {}
    for r in pq.read_table(os.path.join(tables_dir, "tariff_pages.parquet")).to_pylist():
        if r["status"] == 200 and re.search(r"j_\d\d\.htm\Z", r["url"]) and (r["url"] not in latest or r["fetched_at"] > latest[r["url"]]["fetched_at"]):
            latest[r["url"]] = r
    for url, r in latest.items():
        chapter, kept, rejected = url[-6:-4], 0, 0
        for cells in page_rows(r["content"])[5:]:
            if len(cells) < 3:
                rejected += 1
            elif not (cells[:2] == ["", ""] and cells[2].startswith("第")) and not (chapter == "72" and cells[2].startswith("－" * 6)):
                kept += len(cells) < 5 or cells[4] != ""
        yield url, int(re.search(r"exp/(\d{4})", url)[1]), chapter, kept, rejected


def test_rows_without_a_description_cell_are_rejected(spark, mid_dir, tmp_path):
    # A made-up page of one heading, two leaves, and two rows that break off early.
    row = lambda *cells: "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    page = "<table>" + row("x") * 5 + row("01.01", "", "馬", "", "") + row("01") + row("0101.21", "000", "－純粋種", "", "NO") + row("0101.29", "000") + row("0101.30", "000", "－ろ馬") + "</table>"
    url = "https://schedule.example.invalid/exp/2022_01_01/data/print_j_01.htm"
    pages = spark.createDataFrame([(url, dt.datetime(2024, 1, 1), 200, bytearray(page.encode("cp932")))], "url string, fetched_at timestamp, status int, content binary")
    tables, out = changed_tables(mid_dir, tmp_path / "tables", tariff_pages=pages), str(tmp_path / "release")
    assert_same_rows(master_release.release_master(spark, tables, out), [(url, 2022, "01", 2, 2)])
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    assert_same_rows(rejects, [(url, 6, "01", None, 2022), (url, 8, "0101.29", "000", 2022)], ["url", "row_pos", "code6", "code3", "year"])
    (lines,) = csv_files(os.path.join(out, "master")).values()
    assert [(r["HSコード"], r["大項目"], r["中項目"], r["単位2"]) for r in lines] == [("010121000", "馬", "－純粋種", "NO"), ("010130000", "馬", "－ろ馬", "")]


def test_editions_before_the_first_are_refused(spark, mid_dir, tmp_path):
    with pytest.raises(ValueError):
        master_release.release_master(spark, mid_dir, str(tmp_path), years=[2009])
    assert not os.listdir(tmp_path)


MONTHS_SQL = f"""
WITH stat_records AS ({LATEST_FETCH_UPSERT_SQL}), t AS ({TRADE_REPORT_FROM_RECORDS_SQL})
SELECT m.year, m.month, count(t.year), count(t.year) FILTER (WHERE NOT EXISTS (SELECT 1 FROM hs_master h WHERE h.year = t.year AND h.hs_code = t.hs_code)),
       count(t.year) FILTER (WHERE region IS NULL)
FROM (SELECT DISTINCT year, month FROM stat_records) m LEFT JOIN t ON (t.year, t.month) = (m.year, m.month) GROUP BY ALL
"""


FIELDS = ["cat01_code", "cat02_code", "統計品目表の数量・金額", "税関", "国", "time_code", "時間軸(年次)", "unit", "value"]


def model_reconciliation(tables_dir):
    pages = [r for t in ("stat_responses", "archived_responses") for r in pq.read_table(os.path.join(tables_dir, f"{t}.parquet")).to_pylist()]
    parsed, landed = {}, {}
    for page in {tuple(p.items()) for p in pages}:
        page = dict(page)
        lines = re.split("\r?\n", page["body"])
        if '"VALUE"' not in lines:
            continue
        header, *records = csv.reader(io.StringIO("\n".join(x for x in lines[lines.index('"VALUE"') + 1 :] if x)))
        counts = parsed.setdefault((page["dataset_id"], page["year"], page["month"]), Counter())
        counts.update(tuple(dict(zip(header, r)).get(f) or None for f in FIELDS) for r in records)
    names = ["cat01_code", "cat02_code", "measure_label", "customs", "country_label", "time_code", "year_label", "unit", "value"]
    for r in pq.read_table(os.path.join(tables_dir, "stat_records.parquet")).to_pylist():
        landed.setdefault((r["dataset_id"], r["year"], r["month"]), Counter())[tuple(r[n] or None for n in names)] += 1
    for key in parsed.keys() | landed.keys():
        p, q = parsed.get(key, Counter()), landed.get(key, Counter())
        if p or q:
            yield (*key, p.total(), q.total(), len(p.keys() & q.keys()), "responses" if not q else "both" if p else "records")


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_feeds_match_a_plain_comparison(spark, mid_dir, odd_dir, which):
    tables = mid_dir if which == "mid" else odd_dir
    assert_same_rows(reconciliation.response_vs_record_reconciliation(spark, tables), list(model_reconciliation(tables)))


def test_built_and_published_masters_are_compared_by_year(spark, mid_dir):
    found = master_release.built_vs_published_master(spark, mid_dir)
    kinds = {r.difference: r["count"] for r in found.groupBy("difference").count().collect()}
    assert set(kinds) == {"only built", "only published", "changed"}
    published = read_table(spark, mid_dir, "published_masters")
    assert master_release.master_differences(published, published).isEmpty()
    assert found.select("year", "hs_code").distinct().count() < published.select("year", "hs_code").distinct().count() / 2
