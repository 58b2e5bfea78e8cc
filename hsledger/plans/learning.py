"""Learned helpers: chapter suggestions for free-text descriptions, and quantities for unpaired amounts.

Both are fitted and applied with joins and aggregations only, so they scale
with the tables and never gather a model or a group on one machine.

Chapter suggestion is a multinomial naive Bayes model over character bigrams
of master labels. A description is scored only against chapters sharing at
least one bigram with it (found by an equi-join on the bigram), which avoids
pairing every description with every chapter; the fan-out of a bigram is at
most the number of chapters.

Quantity imputation divides an amount by the typical unit value of its
commodity and year, learned from records that do have both measures. The fewer
a commodity has, the more its chapter's typical unit value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hsledger.functions.text import DEPTH_MARK, ustrip
from hsledger.operators import outline as ol
from hsledger.operators.records import PAIR_KEY, with_measures
from hsledger.sources.tables import read_table

LABEL_COLUMNS = [f"level{d}" for d in range(6)]


def clean_text(c) -> F.Column:
    """Description text without depth dashes and surrounding white space."""
    return ustrip(F.regexp_replace(c, f"^{DEPTH_MARK}+", ""))


def bigrams(text: F.Column) -> F.Column:
    """Character bigrams of a text; a one-character text is its own token."""
    return F.when(
        F.length(text) >= 2,
        F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, 2)),
    ).when(F.length(text) == 1, F.array(text))


def label_documents(master: DataFrame) -> DataFrame:
    """Distinct (chapter, label text) pairs of every level of the master."""
    parts = master.select(
        F.substring("hs_code", 1, 2).alias("chapter"),
        F.explode(F.array(*[clean_text(F.col(c)) for c in LABEL_COLUMNS])).alias("text"),
    )
    return parts.where(F.col("text").isNotNull() & (F.col("text") != "") & (F.length("chapter") == 2)).distinct()


def fit_chapter_model(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes counts: per (bigram, chapter) ``n``; per chapter ``prior_log`` and ``denom_log``."""
    grams = docs.select("chapter", F.explode(bigrams(F.col("text"))).alias("gram"))
    counts = grams.groupBy("gram", "chapter").agg(F.count(F.lit(1)).alias("n"))
    # Two scalars of the model: vocabulary size and number of training documents.
    vocab = grams.select("gram").distinct().count()
    total_docs = docs.count()
    per_chapter = grams.groupBy("chapter").agg(F.count(F.lit(1)).alias("tokens"))
    docs_per_chapter = docs.groupBy("chapter").agg(F.count(F.lit(1)).alias("docs"))
    chapters = per_chapter.join(docs_per_chapter, "chapter").select(
        "chapter",
        F.log(F.col("docs") / F.lit(total_docs)).alias("prior_log"),
        F.log(F.col("tokens") + F.lit(vocab)).alias("denom_log"),
    )
    return counts, chapters


def suggest_chapters(queries: DataFrame, counts: DataFrame, chapters: DataFrame, id_cols: list[str]) -> DataFrame:
    """The most likely chapter for each query text (column ``text``), with its log score.

    Texts sharing no bigram with any chapter get no suggestion.
    """
    q = queries.withColumn("grams", bigrams(F.col("text"))).withColumn("k", F.size("grams"))
    exploded = q.select(*id_cols, "k", F.explode("grams").alias("gram"))
    hits = exploded.join(counts, "gram")
    matched = hits.groupBy(*id_cols, "k", "chapter").agg(F.sum(F.log(F.col("n") + 1)).alias("matched"))
    scored = matched.join(chapters, "chapter").withColumn(
        "score", F.col("prior_log") + F.col("matched") - F.col("k") * F.col("denom_log")
    )
    best = scored.groupBy(*id_cols).agg(
        F.max_by("chapter", F.struct("score", F.col("chapter"))).alias("suggested_chapter"),
        F.max("score").alias("score"),
    )
    return queries.join(best, id_cols, "left")


def suggest_hs_code_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chapter suggested for every landed outline leaf from master labels, beside the page's own chapter."""
    master = read_table(spark, tables_dir, "hs_master")
    counts, chapters = fit_chapter_model(label_documents(master))
    rows = ol.extract_outline_rows(read_table(spark, tables_dir, "tariff_pages"))
    leaves = rows.where(~F.col("unit2").eqNullSafe("")).select(
        "url", "row_pos", F.col("chapter").alias("page_chapter"), "description", clean_text(F.col("description")).alias("text")
    ).where(F.col("text").isNotNull() & (F.col("text") != ""))
    suggested = suggest_chapters(leaves, counts, chapters, ["url", "row_pos"])
    return suggested.select(
        "url",
        "row_pos",
        "description",
        "page_chapter",
        "suggested_chapter",
        "score",
        (F.col("suggested_chapter") == F.col("page_chapter")).alias("agrees"),
    )


# The chapter's typical unit value weighs as much as this many paired records of the commodity.
CHAPTER_PAIRS = 1.0
QUANTILE_ACCURACY = 10_000


def paired_unit_values(records: DataFrame) -> DataFrame:
    """Observation keys with exactly one numeric amount and one positive quantity: ``uv`` in yen per unit."""
    rows = with_measures(records).where("(is_amount OR is_quantity) AND is_hs9")
    keys = rows.groupBy(*PAIR_KEY).agg(
        F.count_if("is_amount").alias("n_a"),
        F.count_if("is_quantity").alias("n_q"),
        F.max(F.when(F.col("is_amount"), F.col("number"))).alias("amount"),
        F.max(F.when(F.col("is_quantity"), F.col("number"))).alias("quantity"),
    )
    both = keys.where((F.col("n_a") == 1) & (F.col("n_q") == 1) & F.col("amount").isNotNull() & (F.col("quantity") > 0))
    return both.withColumn("uv", F.col("amount") * 1000.0 / F.col("quantity"))


def fit_unit_values(paired: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typical (median) unit value per (year, code) and per (year, chapter), from sketches.

    The chapter table also carries the year's overall median (``uv_year``),
    used when a chapter has no paired record at all.
    """
    by_code = paired.groupBy("year", F.col("cat01_code").alias("hs_code")).agg(
        F.percentile_approx("uv", 0.5, QUANTILE_ACCURACY).alias("uv_code"), F.count(F.lit(1)).alias("pairs")
    )
    by_chapter = paired.groupBy("year", F.substring("cat01_code", 1, 2).alias("chapter")).agg(
        F.percentile_approx("uv", 0.5, QUANTILE_ACCURACY).alias("uv_chapter")
    )
    by_year = paired.groupBy("year").agg(F.percentile_approx("uv", 0.5, QUANTILE_ACCURACY).alias("uv_year"))
    return by_code, by_chapter.unionByName(by_year.withColumn("chapter", F.lit(None).cast("string")), allowMissingColumns=True)


def predict_quantities(amounts: DataFrame, by_code: DataFrame, by_chapter: DataFrame) -> DataFrame:
    """``predicted_quantity`` = amount (thousand yen) × 1000 / typical unit value, with its ``basis``.

    The unit value is the geometric mean of the commodity's and its chapter's, weighted by the
    commodity's paired records. Without an amount or any unit value the prediction is null.
    """
    a = amounts.withColumn("hs_code", F.col("cat01_code")).withColumn("chapter", F.substring("cat01_code", 1, 2))
    chapters = by_chapter.where(F.col("chapter").isNotNull()).select("year", "chapter", "uv_chapter")
    years = by_chapter.where(F.col("chapter").isNull()).select("year", "uv_year")
    joined = (
        a.join(by_code, ["year", "hs_code"], "left")
        .join(chapters, ["year", "chapter"], "left")
        .join(years, "year", "left")
    )
    wider = F.when(F.col("uv_chapter") > 0, F.col("uv_chapter")).when(F.col("uv_year") > 0, F.col("uv_year"))
    own = F.col("uv_code") > 0
    blended = F.exp((F.col("pairs") * F.log("uv_code") + CHAPTER_PAIRS * F.log(wider)) / (F.col("pairs") + CHAPTER_PAIRS))
    uv = F.when(own, F.coalesce(blended, "uv_code")).otherwise(wider)
    basis = F.when(own, "code").when(F.col("uv_chapter") > 0, "chapter").when(F.col("uv_year") > 0, "year")
    return joined.withColumn("predicted_quantity", F.col("amount") * 1000.0 / uv).withColumn("basis", basis)


def unpaired_amounts(records: DataFrame) -> DataFrame:
    """The distinct amount records (``PAIR_KEY`` and ``amount``) whose key has no quantity record."""
    rows = with_measures(records).where("is_amount OR is_quantity")
    paired = F.max("is_quantity").over(Window.partitionBy(*PAIR_KEY))
    unpaired = rows.select(*PAIR_KEY, "is_amount", F.col("number").alias("amount"), paired.alias("paired")).where("is_amount AND NOT paired")
    return unpaired.select(*PAIR_KEY, "amount").distinct()


def impute_missing_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted quantities of amount records that have no quantity partner."""
    records = read_table(spark, tables_dir, "stat_records")
    by_code, by_chapter = fit_unit_values(paired_unit_values(records))
    predicted = predict_quantities(unpaired_amounts(records), by_code, by_chapter)
    return predicted.select(
        "dataset_id", "year", "month", "hs_code", "customs", "country", "amount", "predicted_quantity", "basis"
    )
