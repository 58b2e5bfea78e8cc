"""Export growth by price and volume and by new and lost commodities, and exports by tariff section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.operators import records as rec
from hsledger.plans.dimensions import CHAPTER_KEY_NORMALIZE_SQL
from hsledger.plans.record_audits import SELECT_PERIOD_RECORDS_SQL
from hsledger.plans.tariff import first_chapter_lines
from hsledger.plans.trade_stats import RECORD_VIEW_SQL
from hsledger.sources.tables import read_table

EXPORT_PRICE_INDEX_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
c AS (
    SELECT year, cat01_code AS code, sum(number) FILTER (WHERE measure = '金額')::DOUBLE AS v, sum(number) FILTER (WHERE measure = '数量2')::DOUBLE AS q
    FROM r WHERE is_hs9 GROUP BY ALL
),
w AS (SELECT year, substr(code, 1, 2) AS chapter, sum(v) AS whole FROM c GROUP BY ALL),
m AS (
    SELECT n.year, substr(n.code, 1, 2) AS chapter, n.v AS v1, n.q AS q1, o.v AS v0, o.q AS q0, n.v / n.q AS p1, o.v / o.q AS p0
    FROM c n JOIN c o ON o.code = n.code AND o.year = n.year - 1
    WHERE n.v > 0 AND n.q > 0 AND o.v > 0 AND o.q > 0
),
i AS (
    SELECT year, chapter, count(*) AS matched_codes, sum(v1) / sum(v0) AS value_ratio,
           sqrt(sum(p1 * q0) / sum(p0 * q0) * sum(p1 * q1) / sum(p0 * q1)) AS price_index, sum(v1) AS matched
    FROM m GROUP BY ALL
)
SELECT year, chapter, matched_codes, value_ratio, price_index, value_ratio / price_index, matched / whole
FROM i JOIN w USING (year, chapter)
"""


def export_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chapter's yearly export growth, split into a price and a volume index.

    Both compare commodities sold in the year and in the calendar year before;
    ``coverage`` is their part of the chapter's amount. The price index is the
    geometric mean of the changes at the old and at the new quantities. Records
    are summed per year and code first, so a code's history is a few rows.
    """
    records = rec.code_length_filter(rec.with_measures(read_table(spark, tables_dir, "stat_records")))
    total = lambda measure: F.sum(F.when(F.col(measure), F.col("number"))).cast("double")
    codes = records.groupBy("year", "cat01_code").agg(total("is_amount").alias("v1"), total("is_quantity").alias("q1"))
    sold = (F.col("v1") > 0) & (F.col("q1") > 0)
    # Years without both totals are set aside, so the row before is the last year of sales.
    history = Window.partitionBy("cat01_code", F.coalesce(sold, F.lit(False))).orderBy("year")
    before = codes.withColumns({c: F.lag(x).over(history) for c, x in (("year_before", "year"), ("v0", "v1"), ("q0", "q1"))})
    matched = F.coalesce(sold & (F.col("year_before") == F.col("year") - 1), F.lit(False))
    of_matched = lambda value: F.sum(F.when(F.col("matched"), value))
    v1, q1, v0, q0 = (F.col(c) for c in ("v1", "q1", "v0", "q0"))
    sums = before.withColumn("matched", matched).groupBy("year", F.substring("cat01_code", 1, 2).alias("chapter")).agg(
        F.count_if("matched").alias("matched_codes"),
        of_matched(v1).alias("new"),
        of_matched(v0).alias("old"),
        of_matched(v1 / q1 * q0).alias("old_at_new_prices"),
        of_matched(v0 / q0 * q1).alias("new_at_old_prices"),
        F.sum("v1").alias("whole"),
    )
    price = F.sqrt(F.col("old_at_new_prices") / F.col("old") * F.col("new") / F.col("new_at_old_prices"))
    ratio = F.col("new") / F.col("old")
    found = sums.where("matched_codes > 0")
    return found.select("year", "chapter", "matched_codes", ratio.alias("value_ratio"), price.alias("price_index"), (ratio / price).alias("volume_index"), (F.col("new") / F.col("whole")).alias("coverage"))


TRADE_VALUE_BY_SECTION_YEAR_SQL = f"""
WITH stat_records AS ({SELECT_PERIOD_RECORDS_SQL}), r AS ({RECORD_VIEW_SQL}),
k AS (
    SELECT *, bool_or(measure = '数量2') OVER (PARTITION BY dataset_id, year, month, cat01_code, month_label_sql, customs, country, year_label) AS paired
    FROM r WHERE is_hs9
),
s AS (SELECT chapter_key, arg_min(struct_pack(s := section_no), line_no).s AS section_no FROM chapter_sections JOIN ({CHAPTER_KEY_NORMALIZE_SQL}) USING (line_no) GROUP BY ALL)
SELECT year, section_no, count(*) AS records, sum(number)::BIGINT AS amount_total
FROM k LEFT JOIN s ON chapter_key = substr(cat01_code, 1, 2) WHERE measure = '金額' AND paired GROUP BY ALL
"""


def trade_value_by_section_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export amount of the trade table per year and tariff section; an amount with several quantities counts once.

    Amounts and quantities are counted per observation instead of joined, and
    sums per chapter meet the chapter table.
    """
    catalog, months = (read_table(spark, tables_dir, t) for t in ("dataset_catalog", "month_codes"))
    records = rec.select_period_records(read_table(spark, tables_dir, "stat_records"), catalog, months)
    observations = rec.with_measures(rec.code_length_filter(records)).groupBy(*rec.PAIR_KEY).agg(
        F.count_if("is_amount").alias("records"), F.sum(F.when(F.col("is_amount"), F.col("number"))).alias("amount"), F.count_if("is_quantity").alias("quantities")
    )
    paired = observations.where("records > 0 AND quantities > 0").groupBy("year", F.substring("cat01_code", 1, 2).alias("chapter"))
    chapters = paired.agg(F.sum("records").alias("records"), F.sum("amount").alias("amount"))
    sections = first_chapter_lines(read_table(spark, tables_dir, "chapter_sections")).select("chapter", "section_no")
    return chapters.join(sections, "chapter", "left").groupBy("year", "section_no").agg(F.sum("records").alias("records"), F.sum("amount").alias("amount_total"))


EXPORT_GROWTH_MARGINS_SQL = f"""
WITH r AS ({RECORD_VIEW_SQL}),
s AS (
    SELECT year, country, cat01_code AS code, sum(number) AS amount
    FROM r WHERE is_hs9 AND measure = '金額' GROUP BY ALL HAVING sum(number) > 0
),
b AS (
    SELECT coalesce(n.year, o.year + 1) AS year, CASE WHEN n.year IS NULL THEN o.country ELSE n.country END AS country, n.amount AS new, o.amount AS old
    FROM s n FULL JOIN s o ON o.code = n.code AND o.year + 1 = n.year AND coalesce(o.country, '_') = coalesce(n.country, '_')
)
SELECT year, country, coalesce(sum(new) FILTER (WHERE old IS NULL), 0)::BIGINT, coalesce(sum(old) FILTER (WHERE new IS NULL), 0)::BIGINT,
       coalesce(sum(new - old), 0)::BIGINT, count(*) FILTER (WHERE old IS NULL), count(*) FILTER (WHERE new IS NULL), count(new - old)
FROM b WHERE year IN (SELECT year FROM s) AND year - 1 IN (SELECT year FROM s) GROUP BY ALL
"""


def export_growth_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's yearly export change by commodities newly sold there, no longer sold there, and sold in both years.

    A commodity's yearly amount counts twice: in its own year, and in the next
    year as the amount before. One grouping then brings both together, lost
    commodities included, without joining the sales to themselves. Years without
    any sales in them or in the year before have no rows.
    """
    records = rec.code_length_filter(rec.amount_rows(read_table(spark, tables_dir, "stat_records")))
    sales = records.groupBy("year", "country", "cat01_code").agg(F.sum("number").alias("amount")).where("amount > 0")
    none = F.lit(None).cast("long")
    entry = lambda year, new, old: F.struct(year.alias("year"), new.alias("new"), old.alias("old"))
    year, amount = F.col("year"), F.col("amount")
    both = sales.select("country", "cat01_code", F.inline(F.array(entry(year, amount, none), entry(year + 1, none, amount))))
    commodities = both.groupBy("year", "country", "cat01_code").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.col("new") - F.col("old")
    total = lambda value, where: F.coalesce(F.sum(F.when(where, value)), F.lit(0))
    is_new, is_lost = F.col("old").isNull(), F.col("new").isNull()
    margins = commodities.groupBy("year", "country").agg(
        total(F.col("new"), is_new).alias("new_amount"),
        total(F.col("old"), is_lost).alias("lost_amount"),
        total(change, change.isNotNull()).alias("continuing_change"),
        F.count_if(is_new).alias("new_codes"),
        F.count_if(is_lost).alias("lost_codes"),
        F.count(change).alias("continuing_codes"),
    )
    # A year's few countries tell whether anything was sold in it, and in the year before.
    countries = Window.partitionBy("year")
    sold = lambda codes: F.max(F.col(codes) + F.col("continuing_codes")).over(countries) > 0
    return margins.select("*", sold("new_codes").alias("sold"), sold("lost_codes").alias("sold_before")).where("sold AND sold_before").drop("sold", "sold_before")
