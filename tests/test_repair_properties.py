"""Property tests: the window-based repairs equal a sequential reading of random outlines, page by page."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hsledger.operators import outline as ol

from .test_tariff import model_forward_fill, model_repairs

ROW = st.tuples(
    st.integers(min_value=0, max_value=7),
    st.sampled_from(["", "", "01.01", "0101.10", "0101.20"]),
    st.sampled_from(["", "", "100", "110", "000"]),
    st.sampled_from(["", "Item", "Part", "第2節"]),
    st.sampled_from(["", "KG", None]),
)
PAGE = st.lists(ROW, min_size=1, max_size=14)

SCHEMA = "url STRING, chapter STRING, row_pos INT, code6 STRING, code3 STRING, description STRING, unit1 STRING, unit2 STRING"


def _outline(pages):
    rows, model_pages = [], {}
    for chapter, page in pages.items():
        url = f"https://schedule.example.invalid/exp/2099/data/print_j_{chapter}.htm"
        model_pages[url] = []
        for i, (depth, code6, code3, word, unit2) in enumerate(page):
            desc = "－" * depth + word if word or depth else ""
            rec = dict(url=url, row_pos=5 + i, code6=code6, code3=code3, description=desc, unit1="", unit2=unit2)
            rows.append((url, chapter, 5 + i, code6, code3, desc, "", unit2))
            model_pages[url].append(rec)
    return rows, model_pages


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(general=PAGE, steel=PAGE, tin=PAGE, parts=st.integers(min_value=1, max_value=5))
def test_repairs_equal_sequential_model(spark, general, steel, tin, parts):
    rows, pages = _outline({"03": general, "72": steel, "80": tin})
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = {(r.url, r.row_pos): r for r in ol.repaired_outline(df).collect()}
    repairs = model_repairs(pages)
    fills = model_forward_fill(pages)
    for key, (desc, code6, code3) in repairs.items():
        assert (got[key].description_fixed, got[key].code6_fixed, got[key].code3_fixed) == (desc, code6, code3)
    for key, code6 in fills.items():
        assert got[key].code6_fixed == code6
    assert set(got) == set(repairs) | set(fills)
