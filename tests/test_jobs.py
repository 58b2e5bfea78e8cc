"""Backfill, streaming, approximate and learned jobs."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hsledger.operators.records import RECORD_COLUMNS
from hsledger.plans import approx, learning, record_audits, trade_stats
from hsledger.sources.tables import table_path
from hsledger.plans.tariff import extract_outline_rows as tariff_rows
from hsledger.streaming import jobs

from .conftest import assert_same_rows, duck_rows


def _split_parquet(src, dest_dir, parts, key, repeat_first=False):
    """Write ``src`` as several files ordered by ``key`` descending (late arrivals first); optionally repeat rows."""
    table = pq.read_table(src)
    rows = table.to_pylist()
    rows.sort(key=lambda r: (r[key] is None, r[key]), reverse=True)
    n = len(rows)
    os.makedirs(dest_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = rows[i * n // parts : (i + 1) * n // parts]
        if repeat_first and i == parts - 1:
            chunk = chunk + rows[: max(1, n // 20)]
        path = os.path.join(dest_dir, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=table.schema), path)
        paths.append(path)
    return paths


def test_stream_monthly_totals_restart_and_late_rows(spark, mid_dir, tmp_path):
    landing = str(tmp_path / "landing")
    staged = str(tmp_path / "staged")
    paths = _split_parquet(table_path(mid_dir, "stat_records"), staged, 3, "fetched_at")
    os.makedirs(landing)
    table, ckpt = str(tmp_path / "totals"), str(tmp_path / "ckpt")
    os.rename(paths[0], os.path.join(landing, "part-0.parquet"))
    jobs.run_available(jobs.monthly_totals_stream(spark, landing, table, ckpt, files_per_batch=1))
    for p in paths[1:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.run_available(jobs.monthly_totals_stream(spark, landing, table, ckpt, files_per_batch=1))
    got = jobs.latest_version(spark, table).select(*jobs.MONTHLY_TOTALS_KEY, "amount_total", "records")
    assert_same_rows(got, duck_rows(trade_stats.STREAM_MONTHLY_TOTALS_SQL, mid_dir))


def test_record_streams_read_a_table_stored_as_a_folder(spark, small_dir, tmp_path):
    _split_parquet(table_path(small_dir, "stat_records"), table_path(str(tmp_path), "stat_records"), 3, "fetched_at")
    for name in ("dataset_catalog", "month_codes", "hs_master", "country_regions"):
        os.symlink(table_path(small_dir, name), table_path(str(tmp_path), name))
    assert_same_rows(jobs.stream_monthly_totals(spark, str(tmp_path)), duck_rows(trade_stats.STREAM_MONTHLY_TOTALS_SQL, small_dir))
    assert_same_rows(jobs.stream_trade_report(spark, str(tmp_path)), duck_rows(record_audits.CURRENT_TRADE_SQL, small_dir))


EXACT_DISTINCT_SQL = f"""
WITH r AS ({trade_stats.RECORD_VIEW_SQL})
SELECT year, country, count(DISTINCT cat01_code) FROM r
WHERE measure = '金額' AND is_hs9 AND country IS NOT NULL GROUP BY ALL
"""

EXACT_SHARES_SQL = f"""
WITH r AS ({trade_stats.RECORD_VIEW_SQL}),
t AS (SELECT year, cat01_code AS hs_code, sum(number) AS total FROM r WHERE measure = '金額' AND is_hs9 GROUP BY ALL)
SELECT year, hs_code, total, total * 1.0 / sum(total) OVER (PARTITION BY year) AS share FROM t
"""

EXACT_QUANTILES_SQL = f"""
WITH r AS ({trade_stats.RECORD_VIEW_SQL}),
k AS (
    SELECT dataset_id, year, month, cat01_code, customs, country_label,
           count(*) FILTER (WHERE measure = '金額') AS n_a, count(*) FILTER (WHERE measure = '数量2') AS n_q,
           max(CASE WHEN measure = '金額' THEN number END) AS a, max(CASE WHEN measure = '数量2' THEN number END) AS q
    FROM r WHERE measure IN ('金額', '数量2') AND is_hs9 GROUP BY ALL
)
SELECT year, substr(cat01_code, 1, 2), count(*), quantile_cont(a * 1000.0 / q, 0.5), quantile_cont(a * 1000.0 / q, 0.9)
FROM k WHERE n_a = 1 AND n_q = 1 AND a IS NOT NULL AND q > 0 GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_approximate_reports_within_bounds(spark, mid_dir, odd_dir, which):
    d = mid_dir if which == "mid" else odd_dir
    exact = {(y, c): n for y, c, n in duck_rows(EXACT_DISTINCT_SQL, d)}
    got = {(r.year, r.country): r.approx_codes for r in approx.approx_distinct_codes_per_country(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    shares = duck_rows(EXACT_SHARES_SQL, d)
    top = {(r.year, r.hs_code): r.approx_amount for r in approx.approx_top_codes_by_value(spark, d).collect()}
    for year, code, total, share in shares:
        if share is not None and share >= 0.01:
            assert (year, code) in top and abs(top[(year, code)] - float(total)) <= 0.01 * float(total)
        if share is None or share < 0.009:
            assert (year, code) not in top

    exact_q = {(y, c): (n, p50, p90) for y, c, n, p50, p90 in duck_rows(EXACT_QUANTILES_SQL, d)}
    got_q = {(r.year, r.chapter): (r.n, r.p50, r.p90) for r in approx.approx_unit_value_quantiles(spark, d).collect()}
    assert set(got_q) == set(exact_q)
    for k, (n, p50, p90) in exact_q.items():
        assert got_q[k][0] == n
        assert abs(got_q[k][1] - p50) <= 0.05 * abs(p50) and abs(got_q[k][2] - p90) <= 0.05 * abs(p90)


# Labels made up for this test: each chapter has its own vocabulary, combined at random.
CHAPTER_WORDS = {
    "03": ["魚", "鮭", "鱈", "えび", "かに", "貝"],
    "72": ["鋼", "鉄", "合金鋼", "棒", "線材", "板"],
    "84": ["機械", "ポンプ", "エンジン", "軸受", "弁", "歯車"],
    "61": ["衣類", "ニット", "シャツ", "靴下", "手袋", "帽子"],
}
SHARED_WORDS = ["その他のもの", "の部分品", "（冷凍したもの）", "製品", "材料"]


def _made_up_master(spark, n_per_chapter=60, seed=7):
    import random

    rng = random.Random(seed)
    rows = []
    for ch, words in CHAPTER_WORDS.items():
        for i in range(n_per_chapter):
            label = "－" * rng.randint(0, 3) + rng.choice(words) + rng.choice(words) + rng.choice(SHARED_WORDS)
            rows.append((f"{ch}{i:07d}", label))
    return spark.createDataFrame(rows, "hs_code STRING, level0 STRING").select(
        "hs_code", "level0", *[F.lit(None).cast("string").alias(f"level{d}") for d in range(1, 6)]
    )


def test_chapter_model_held_out_accuracy(spark):
    docs = learning.label_documents(_made_up_master(spark)).withColumn("bucket", F.abs(F.hash("text")) % 4)
    train, held = docs.where("bucket <> 0"), docs.where("bucket = 0").withColumn("doc", F.monotonically_increasing_id())
    counts, chapters = learning.fit_chapter_model(train)
    pred = learning.suggest_chapters(held, counts, chapters, ["doc"]).collect()
    assert len(pred) >= 20
    accuracy = sum(r.suggested_chapter == r.chapter for r in pred) / len(pred)
    majority = max(held.groupBy("chapter").count().collect(), key=lambda r: r["count"])["count"] / len(pred)
    assert accuracy >= 0.9 and accuracy > majority


def test_suggestions_cover_every_landed_leaf(spark, mid_dir):
    out = learning.suggest_hs_code_from_description(spark, mid_dir)
    leaves = (
        tariff_rows(spark, mid_dir)
        .where(~F.col("unit2").eqNullSafe(""))
        .where(learning.clean_text(F.col("description")) != "")
        .count()
    )
    assert out.count() == leaves


def _made_up_records(spark, seed=11):
    """Amount and quantity records made up for this test: each code has its own unit value, with noise."""
    import math
    import random

    rng = random.Random(seed)
    rows = []
    codes = [f"{ch:02d}{i:07d}" for ch in (3, 72, 84) for i in range(20)]
    base = {c: 10 ** rng.uniform(2, 6) for c in codes}
    for c in codes:
        for k in range(12):
            q = rng.randint(5, 5000)
            a = max(1, round(q * base[c] * math.exp(rng.gauss(0, 0.2)) / 1000))
            country = f"{100 + k}_C{k}"
            for label, value in (("1月_金額", a), ("1月_数量2", q)):
                rows.append(("D", 2020, 1, c, label, "100_Office", country, "2020年", str(value)))
    schema = (
        "dataset_id STRING, year INT, month INT, cat01_code STRING, measure_label STRING, customs STRING, "
        "country_label STRING, year_label STRING, value STRING"
    )
    return spark.createDataFrame(rows, schema)


def test_quantity_imputation_held_out_error(spark):
    paired = learning.paired_unit_values(_made_up_records(spark)).withColumn(
        "bucket", F.abs(F.hash("cat01_code", "country")) % 4
    )
    train, test = paired.where("bucket <> 0"), paired.where("bucket = 0")
    by_code, by_chapter = learning.fit_unit_values(train)
    pred = learning.predict_quantities(test, by_code, by_chapter)
    assert pred.where(F.col("predicted_quantity").isNull()).count() == 0
    global_uv = train.agg(F.percentile_approx("uv", 0.5)).first()[0]
    row = pred.select(
        F.abs(F.log(F.col("predicted_quantity") / F.col("quantity"))).alias("err"),
        F.abs(F.log(F.col("amount") * 1000.0 / F.lit(global_uv) / F.col("quantity"))).alias("base_err"),
    ).agg(F.percentile_approx("err", 0.5).alias("err"), F.percentile_approx("base_err", 0.5).alias("base")).first()
    assert row.err < 0.3 < row.base


def test_imputation_covers_unpaired_amounts(spark, mid_dir):
    out = learning.impute_missing_quantity(spark, mid_dir)
    assert out.count() > 0
    # Amounts that are no numbers stay, without a prediction.
    assert out.where(F.col("predicted_quantity").isNull() != F.col("amount").isNull()).count() == 0


def test_repeated_amount_gets_one_prediction(spark):
    records = _made_up_records(spark)
    lone = records.where("measure_label = '1月_金額'").limit(1).withColumn("country_label", F.lit("999_Elsewhere"))
    unreadable = lone.withColumn("country_label", F.lit("998_Nowhere")).withColumn("value", F.lit("-"))
    unpaired = learning.unpaired_amounts(records.union(lone).union(lone).union(unreadable))
    found = learning.predict_quantities(unpaired, *learning.fit_unit_values(learning.paired_unit_values(records)))
    predicted = {r.country: r.predicted_quantity for r in found.collect()}
    assert found.count() == 2 and predicted["Elsewhere"] > 0 and predicted["Nowhere"] is None


def test_quantiles_of_groups_of_any_size(spark):
    sizes = spark.createDataFrame([("one", 1), ("two", 2), ("many", 300_000)], "name STRING, size INT")
    values = sizes.select("name", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("v"))
    got = {r.name: (r.n, r.low, r.high) for r in approx.range_quantiles(values, ["name"], "v", low=0.5, high=0.9).collect()}
    assert {k: v[0] for k, v in got.items()} == {"one": 1, "two": 2, "many": 300_000}
    for name, (n, low, high) in got.items():
        assert low == pytest.approx(0.5 * (n - 1), rel=0.02) and high == pytest.approx(0.9 * (n - 1), rel=0.02), name
