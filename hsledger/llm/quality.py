"""Document quality from the text and from where the text comes from.

Two kinds of evidence meet in log odds:

* The document's own evidence: each text measure (capitals, symbols, word
  length, repeated words) falls into a bin, and labelled documents show
  how much more often good documents than bad ones fall into it.
* The site's: the share of good labelled documents per site and per section of
  a site. A site with few labels is drawn towards the global share, a section
  towards its site. How strongly follows from how much sites really differ
  (a Beta prior fitted by moments).

Everything is counted by grouped aggregation over all labelled documents. Only
the measures-by-bins table, of fixed size, passes through the driver.

Null or empty texts fall into bins of their own; null sites and sections are
groups like any other; a site without labels gets the prior above it. A
document labelled several times counts once, as good if at least half of its
labels say so. Labels that are null or of unknown documents are ignored.
Without any usable label every document scores 0.5 and is kept.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hsledger.llm.rows import packed, text_or_empty, unpacked
from hsledger.sources.tables import durable, table_path, written

BINS = 24
# Documents less likely to be good than this go. Under one half, as a lost good document costs more than a kept bad one.
THRESHOLD = 0.4
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = "!#$%&*+<=>@[]^_{|}~\\"
# Shares count against at least so many characters or words; USUAL_WORD is the length of a word with its space.
LEAST_CHARS, LEAST_WORDS, USUAL_WORD = 200, 20, 6


def measures(text: Column) -> list[Column]:
    """One bin number from 0 to BINS - 1 per measure of the whole text.

    Measures of a short text lean towards ordinary values: a few characters are weak evidence.
    """
    length = F.length(text)
    spaces = length - F.length(F.replace(text, F.lit(" "), F.lit("")))
    share = lambda count, of, least: count / F.greatest(of, F.lit(least))
    made_of = lambda chars: share(length - F.length(F.translate(text, chars, "")), length, LEAST_CHARS)
    said_again = F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))"))
    doubling = lambda part: F.ceil(F.log2(1 + 100 * part))
    steps = [
        doubling(made_of(CAPITALS)),
        doubling(made_of(SYMBOLS)),
        F.floor((length + USUAL_WORD * LEAST_WORDS) / (spaces + 1 + LEAST_WORDS)),
        doubling(share(said_again, spaces + 1, LEAST_WORDS)),
    ]
    return [F.least(F.lit(BINS - 1), step).cast("int") for step in steps]


def _bin_evidence(labelled: DataFrame) -> list[list[float]]:
    """For each measure and bin, the log of how much likelier good documents fall into it than bad ones."""
    counts = (
        labelled.select("good", F.posexplode("bins").alias("measure", "bin"))
        .groupBy("measure", "bin")
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
        .collect()
    )
    n_measures = len(measures(F.lit("")))
    table = [[(0, 0)] * BINS for _ in range(n_measures)]
    for row in counts:
        table[row["measure"]][row["bin"]] = (row["good"], row["bad"])
    totals = [[sum(cell[side] for cell in line) for side in (0, 1)] for line in table]
    return [
        [math.log((good + 1) / (all_good + BINS)) - math.log((bad + 1) / (all_bad + BINS)) for good, bad in line]
        for line, (all_good, all_bad) in zip(table, totals)
    ]


def _shrunk(groups: DataFrame, prior: Column, strength: Column) -> Column:
    return (F.col("good") + strength * prior) / (F.col("n") + strength)


def site_posteriors(labelled: DataFrame, levels: list[str]) -> tuple[float, list[DataFrame]]:
    """The global share of good documents, and per depth of ``levels`` a table of (levels so far, posterior).

    The strength of each depth's prior comes from the variance between its
    groups beyond what chance gives groups of their sizes.
    """
    whole = labelled.agg(F.sum("good").alias("good"), F.count("*").alias("n")).first()
    base = ((whole["good"] or 0) + 1) / (whole["n"] + 2)
    tables: list[DataFrame] = []
    for depth in range(1, len(levels) + 1):
        groups = labelled.groupBy(*levels[:depth]).agg(F.sum("good").alias("good"), F.count("*").alias("n"))
        spread = groups.agg(F.sum(F.col("n") * (F.col("good") / F.col("n") - base) ** 2).alias("s"), F.count("*").alias("k")).first()
        chance = base * (1 - base)
        between = ((spread["s"] or 0.0) - spread["k"] * chance) / max(whole["n"], 1)
        strength = F.lit(min(1e4, max(1.0, chance / max(between, 1e-9) - 1)))
        if not tables:
            posterior = groups.withColumn("posterior", _shrunk(groups, F.lit(base), strength))
        else:
            above = _renamed(tables[-1], levels[: depth - 1]).withColumnRenamed("posterior", "above")
            posterior = groups.join(above, _same(levels[: depth - 1])).withColumn("posterior", _shrunk(groups, F.col("above"), strength))
        # Stored, the table is of known size. Where it is small, as a rule, texts are not shuffled for it.
        tables.append(written(posterior.select(*levels[:depth], "posterior"), "posteriors"))
    return base, tables


def _renamed(table: DataFrame, levels: list[str]) -> DataFrame:
    return reduce(lambda df, c: df.withColumnRenamed(c, f"{c}_of_table"), levels, table)


def _same(levels: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"{c}_of_table")) for c in levels))


def score_quality(
    docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", levels: tuple[str, ...] = ("source", "lang"), label: str = "quality"
) -> DataFrame:
    """The input rows packed in one column, with ``evidence`` (log odds of the text), ``site_prior`` and ``p_good``.

    ``levels`` name the columns of site, section and so on, from the widest.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    at = {n: F.col(c) for n, c in zip(names, levels)}
    verdicts = (
        labels.select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
        .where("id IS NOT NULL AND label IS NOT NULL")
        .groupBy("id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("good"))
    )
    content = text_or_empty(text)
    # A few numbers per labelled document, read by every count below.
    labelled = docs.select(F.col(doc_id).alias("id"), F.array(*measures(content)).alias("bins"), *(c.alias(n) for n, c in at.items())).join(verdicts, "id")
    labelled = durable(labelled)
    evidence = _bin_evidence(labelled)
    base, posteriors = site_posteriors(labelled, names)
    scored = packed(docs, bins=F.array(*measures(content)), **at)
    scored = scored.withColumn("evidence", sum(F.get(F.array(*map(F.lit, line)), F.col("bins")[i]) for i, line in enumerate(evidence)))
    for depth, table in enumerate(posteriors, 1):
        scored = scored.join(_renamed(table, names[:depth]).withColumnRenamed("posterior", f"posterior_{depth}"), _same(names[:depth]), "left").drop(
            *(f"{n}_of_table" for n in names[:depth])
        )
    prior = F.coalesce(*(F.col(f"posterior_{depth}") for depth in range(len(levels), 0, -1)), F.lit(base))
    log_odds = F.col("evidence") + F.log(F.col("site_prior") / (1 - F.col("site_prior")))
    return scored.withColumn("site_prior", prior).withColumn("p_good", 1 / (1 + F.exp(-log_odds)))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **columns) -> DataFrame:
    """The input's rows and columns without documents whose chance of being good is under ``threshold``."""
    return unpacked(score_quality(docs, labels, **columns).where(F.col("p_good") >= threshold))


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Every document's chance of being good, with the evidence behind it."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    return scored.select("_input_row.doc_id", "evidence", "site_prior", "p_good", (F.col("p_good") >= THRESHOLD).alias("kept"))
