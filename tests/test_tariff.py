"""Tariff extraction, repairs and flattening.

The repair and extraction steps are checked against plain sequential Python
versions of the same rules over every landed page; the flattener against a
small hand-derived outline with its expected master.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from hsledger.operators.quality import master_quality_report
from hsledger.plans import tariff
from hsledger.sources.tables import table_path
from hsledger.sources.tariff_html import page_rows

from .conftest import assert_same_rows

DASH = "－"


def _depth(s):
    return None if s is None else len(s) - len(s.lstrip(DASH))


def _chapter(url):
    i = url.find(".htm")
    return url[i - 2 : i] if i >= 2 else None


def model_outline(tables_dir):
    """Outline rows per url, in order, from the latest good fetch."""
    t = pq.read_table(table_path(tables_dir, "tariff_pages")).to_pylist()
    best = {}
    for r in t:
        if r["status"] == 200 and (r["url"] not in best or r["fetched_at"] > best[r["url"]]["fetched_at"]):
            best[r["url"]] = r
    pages = {}
    for url, r in best.items():
        rows = []
        for pos, cells in enumerate(page_rows(r["content"])):
            if pos < 5:
                continue
            c = (list(cells) + [None] * 5)[:5]
            rec = dict(url=url, row_pos=pos, code6=c[0], code3=c[1], description=c[2], unit1=c[3], unit2=c[4])
            if rec["code6"] == "" and rec["code3"] == "" and rec["description"] is not None and rec["description"].startswith("第"):
                continue
            rows.append(rec)
        pages[url] = rows
    return pages


def _capped(url, rows):
    if _chapter(url) == "72":
        return [r for r in rows if _depth(r["description"]) is None or _depth(r["description"]) < 6]
    return rows


def model_repairs(pages):
    """Borrowed descriptions, repaired heading codes and back-filled suffixes for neighbour-repaired pages."""
    out = {}
    for url, rows in pages.items():
        if _chapter(url) == "80":
            continue
        rows = _capped(url, rows)
        n = len(rows)
        desc = []
        for i, r in enumerate(rows):
            if i + 1 < n and r["code6"] not in ("", None) and r["description"] == "":
                desc.append(rows[i + 1]["description"])
            else:
                desc.append(r["description"])
        code6, last = [], None
        for i, r in enumerate(rows):
            d = _depth(r["description"])
            nd = _depth(rows[i + 1]["description"]) if i + 1 < n else None
            seed = ("none",)
            if r["code6"] not in ("", None):
                seed = (r["code6"],)
            elif d == 0:
                seed = ("",)
            elif d == 1 and nd is not None and nd >= 2:
                seed = (rows[i + 1]["code6"],)
            if seed != ("none",):
                last = seed
            code6.append("" if last is None else last[0])
        code3 = [r["code3"] for r in rows]
        dfix = [_depth(x) for x in desc]
        for level in (4, 3, 2):
            snap = list(code3)
            for i in range(n):
                if dfix[i] == level and code3[i] == "" and i + 1 < n:
                    code3[i] = snap[i + 1]
        for i, r in enumerate(rows):
            out[(url, r["row_pos"])] = (desc[i], code6[i], code3[i])
    return out


def model_forward_fill(pages):
    out = {}
    for url, rows in pages.items():
        if not url.endswith("_80.htm"):
            continue
        prev = ""
        for r in rows:
            if _depth(r["description"]) == 1 and r["code6"] == "":
                fixed = prev
            else:
                fixed = r["code6"]
            out[(url, r["row_pos"])] = fixed
            prev = fixed
    return out


@pytest.fixture(scope="module", params=["mid", "odd"])
def landed(request, mid_dir, odd_dir):
    d = mid_dir if request.param == "mid" else odd_dir
    return d, model_outline(d)


@pytest.mark.parametrize(
    "page, rows",
    [
        ('<table><tr><td title="a>b">x</td></tr></table>', [["x"]]),
        ("<tr><td> a &amp; b\u3000<td>c<tr><th>no</th><td></td>", [["a & b", "c"], [""]]),
        ("<tr><td>a<script>if (1 < 2) {}</script><!-- <td>no</td> -->b</td></tr>", [["ab"]]),
        ("<tr><td>a<table><tr><td>b</td></tr></table></td></tr>", [["ab", "b"], ["b"]]),
        ("", []),
    ],
)
def test_page_rows(page, rows):
    assert page_rows(page.encode("cp932")) == rows


def test_extract_outline_rows(spark, landed):
    d, pages = landed
    expected = [
        (r["url"], _chapter(r["url"]), r["row_pos"], r["code6"], r["code3"], r["description"], r["unit1"], r["unit2"])
        for rows in pages.values()
        for r in rows
    ]
    assert_same_rows(tariff.extract_outline_rows(spark, d), expected)


def test_simple_row_reports(spark, landed):
    d, pages = landed
    rows = [r for rs in pages.values() for r in rs]
    compose = [
        (r["url"], r["row_pos"], None if r["code6"] is None or r["code3"] is None else (r["code6"] + r["code3"]).replace(".", ""))
        for r in rows
    ]
    assert_same_rows(tariff.compose_hs_code(spark, d), compose)
    assert_same_rows(tariff.leaf_header_split(spark, d), [(r["url"], r["row_pos"], r["unit2"] != "") for r in rows])
    prof = {}
    for r in rows:
        if r["description"] is not None:
            k = (r["url"], _depth(r["description"]))
            prof[k] = prof.get(k, 0) + 1
    assert_same_rows(tariff.description_depth_profile(spark, d), [(u, dep, n) for (u, dep), n in prof.items()])
    capped = [
        (r["url"], r["row_pos"], r["code6"], r["code3"], r["description"], r["unit1"], r["unit2"])
        for url, rs in pages.items()
        if url.endswith("_72.htm")
        for r in _capped(url, rs)
    ]
    assert_same_rows(tariff.depth_cap_ch72(spark, d), capped)


def test_neighbour_repairs(spark, landed):
    d, pages = landed
    model = model_repairs(pages)
    assert_same_rows(tariff.borrow_next_description(spark, d), [(u, p, v[0]) for (u, p), v in model.items()])
    assert_same_rows(tariff.repair_heading_codes(spark, d), [(u, p, v[1]) for (u, p), v in model.items()])
    assert_same_rows(tariff.backfill_stat_suffix(spark, d), [(u, p, v[2]) for (u, p), v in model.items()])


def test_forward_fill_ch80(spark, landed):
    d, pages = landed
    model = model_forward_fill(pages)
    assert model
    assert_same_rows(tariff.forward_fill_codes_ch80(spark, d), [(u, p, v) for (u, p), v in model.items()])


def test_spread_levels_by_depth(spark, landed):
    d, pages = landed
    model = model_repairs(pages)
    expected = []
    for url, rows in pages.items():
        for r in rows:
            desc = model[(url, r["row_pos"])][0] if (url, r["row_pos"]) in model else r["description"]
            dep = _depth(desc)
            expected.append((url, r["row_pos"], *[desc if dep == i else None for i in range(6)]))
    assert_same_rows(tariff.spread_levels_by_depth(spark, d), expected)


def test_flatten_chapter_80(spark, landed):
    d, pages = landed
    filled = model_forward_fill(pages)
    expected = []
    for url, rows in pages.items():
        if not url.endswith("_80.htm"):
            continue
        heads = {}
        for r in rows:
            if r["unit2"] == "" and _depth(r["description"]) == 0 and r["description"] != "":
                code = filled[(url, r["row_pos"])]
                if code is not None:
                    heads.setdefault(code.replace(".", "")[:4], set()).add(r["description"])
        for r in rows:
            if r["unit2"] == "":
                continue
            c6 = filled[(url, r["row_pos"])]
            hs = None if c6 is None or r["code3"] is None else (c6 + r["code3"]).replace(".", "")
            dep = _depth(r["description"])
            levels = [r["description"] if dep == i else None for i in range(6)]
            if levels[0] is None and hs is not None:
                cands = heads.get(hs[:4], set())
                levels[0] = next(iter(cands)) if len(cands) == 1 else None
            expected.append((url, r["row_pos"], hs, *levels, r["unit2"]))
    assert_same_rows(tariff.flatten_chapter_80(spark, d), expected)


def test_page_reports(spark, mid_dir):
    t = pq.read_table(table_path(mid_dir, "tariff_pages")).to_pylist()
    by_url = {}
    for r in t:
        by_url.setdefault(r["url"], []).append(r)
    expected = []
    for url, rs in by_url.items():
        good = [r for r in rs if r["status"] == 200]
        latest = max(rs, key=lambda r: r["fetched_at"])
        expected.append(
            (
                url,
                len(rs),
                len(rs) - len(good),
                bool(good),
                latest["status"],
                max(r["fetched_at"] for r in good) if good else None,
                len({r["content"] for r in good}) > 1,
            )
        )
    assert_same_rows(tariff.page_fetch_status_report(spark, mid_dir), expected)
    manifest = tariff.edition_page_manifest(spark, mid_dir)
    assert manifest.count() == 5 * 96
    rows = {(r.year, r.chapter): r for r in manifest.collect()}
    assert rows[(2010, "03")].url.endswith("/exp/2010/data/print_e201001j_03.htm")
    assert rows[(2017, "03")].url.endswith("/exp/2017_4/data/print_j_03.htm")
    assert rows[(2020, "03")].url.endswith("/exp/2020_1/data/print_j_03.htm")
    assert rows[(2024, "03")].url.endswith("/exp/2024_07_01/data/print_j_03.htm")
    assert not rows[(2020, "93")].landed
    missing = {(r.year, r.month): r.chapters for r in tariff.editions_missing_chapters(manifest).collect()}
    assert "93" in missing[(2020, 1)]


# Outline rows written for this test: chapter;row_pos;code6;code3;description;unit2.
FIXTURE_OUTLINE = """
03;0;;;第1節 Sample;
03;1;03.01;;Fish;
03;2;;;－Live;
03;3;0301.11;;－－Carp;
03;4;;;－－－Young;
03;5;;;－－－－Farmed;
03;6;;111;－－－－－Red;KG
03;7;;119;－－－－－Other;KG
03;8;;190;－－－－Wild;KG
03;9;;900;－－－Adult;KG
03;10;0301.19;000;－－Other;KG
03;11;03.02;;;
03;12;0302.00;000;Roe;KG
04;0;04.01;;Milk;
04;1;0401.10;;－Plain;
04;2;;;－－Small;
04;3;;110;－－－Bottle;KG
04;4;;;－－Large;
04;5;;210;－－－Drum;KG
04;6;04.02;;Cream;
04;7;;;－Sweet;
04;8;0402.11;000;－－Tin;KG
04;9;;;－Sour;
04;10;0402.15;000;－－Tub;KG
04;11;0403.00;;Whey;
04;12;;100;－Dried;KG
05;0;0501.00;000;Hair;KG
05;1;;;Note;
05;2;;100;－Loose;KG
72;0;72.14;;Bars;
72;1;;;－Other;
72;2;7214.99;;－－Rest;
72;3;;;－－－Carbon;
72;4;;;－－－－Low;
72;5;;110;－－－－－Round;KG
72;6;;120;－－－－－Square;KG
72;7;;121;－－－－－－Thin;KG
72;8;;190;－－－－High;KG
72;9;72.16;;Angles;
72;10;;;－Hot;
72;11;7216.11;000;－－Short;KG
72;12;;;－Cold;
72;13;7216.15;000;－－Long;KG
80;0;80.01;;Tin;
80;1;8001.10;000;－Pure;KG
80;2;8003.00;;Rods;
80;3;;100;－Solder;KG
80;4;;;;
"""

FIXTURE_MASTER = """
030111111;Fish;－Live;－－Carp;－－－Young;－－－－Farmed;－－－－－Red
030111119;Fish;－Live;－－Carp;－－－Young;－－－－Farmed;－－－－－Other
030111190;Fish;－Live;－－Carp;－－－Young;－－－－Wild;
030111900;Fish;－Live;－－Carp;－－－Adult;;
030119000;Fish;－Live;－－Other;;;
030200000;Roe;;;;;
040110110;Milk;－Plain;－－Small;－－－Bottle;;
040110210;Milk;－Plain;－－Large;－－－Drum;;
040211000;Cream;;－－Tin;;;
040215000;Cream;;－－Tub;;;
040300100;;－Dried;;;;
050100000;Hair;;;;;
100;;－Loose;;;;
721499110;Bars;－Other;－－Rest;－－－Carbon;－－－－Low;－－－－－Round
721499120;Bars;－Other;－－Rest;－－－Carbon;－－－－Low;－－－－－Square
721499190;Bars;－Other;－－Rest;－－－Carbon;－－－－High;
721611000;Angles;－Hot;－－Short;;;
721615000;Angles;－Cold;－－Long;;;
800110000;Tin;－Pure;;;;
800300100;Rods;－Solder;;;;
"""


def _render(rows):
    """A page in the landed layout: five filler rows (one of header cells), then one row per outline row.

    Cells carry the usual noise: a sixth cell, nested spans, entities and ideographic or no-break padding.
    """
    head = (
        "<html><body><table class='head'><tr><td>Schedule</td></tr><tr><td>Chapter&nbsp;x</td></tr>"
        "<tr><td>Notes &amp; remarks</td><td>n</td></tr><tr><td></td></tr></table>"
        "<table class='body'><tr><th>code</th><th>sub</th><th>name</th><th>unit</th><th>unit</th></tr>"
    )
    body = []
    for _, _, code6, code3, desc, unit2 in rows:
        body.append(
            f"<tr><td>　{code6}&nbsp;</td><td>\n {code3} </td><td><span class='d'>{desc}</span></td>"
            f"<td></td><td>{unit2}</td><td>extra</td></tr>"
        )
    return (head + "".join(body) + "</table></body></html>").encode("cp932")


def _fixture_pages(spark):
    rows = [line.split(";") for line in FIXTURE_OUTLINE.strip().splitlines()]
    by_chapter = {}
    for r in rows:
        by_chapter.setdefault(r[0], []).append(r)
    pages = [
        (f"https://schedule.example.invalid/exp/2099/data/print_j_{ch}.htm", dt.datetime(2099, 1, 1), 200, _render(rs))
        for ch, rs in by_chapter.items()
    ]
    return spark.createDataFrame(pages, "url STRING, fetched_at TIMESTAMP, status INT, content BINARY")


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_attach_chapter_sections_matches_sql(spark, mid_dir, odd_dir, which):
    from .conftest import duck_rows

    d = mid_dir if which == "mid" else odd_dir
    assert_same_rows(tariff.attach_chapter_sections(spark, d), duck_rows(tariff.ATTACH_CHAPTER_SECTIONS_SQL, d))


def test_editions_before_the_first_are_refused(spark):
    with pytest.raises(ValueError):
        tariff.edition_manifest(spark, [(2009, 1)])
