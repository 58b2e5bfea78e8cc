"""Mixing sources to target weights under a token budget.

Documents are leaves of a tree of groups (for example domain, language,
source). A node's budget is shared among its children by weight. A child that
cannot use its share, even by repeating its documents up to ``max_epochs``
times, leaves the rest to its siblings; only what a whole family cannot use
goes back to the level above. Each leaf then takes whole epochs and, of one
more epoch, the documents that come first in a seeded order, up to its budget.

Null group values are groups of their own. Empty and null texts hold no tokens
and are taken with any part of their leaf. Repeated rows share their place in
the order and are taken together. Weights are not negative; a weight of 0 leaves
the group out. An empty input gives an empty result.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hsledger.llm.rows import packed, text_or_empty, unpacked
from hsledger.llm.token_counts import token_count
from hsledger.sources.tables import durable, table_path, written

# Slices of a leaf's seeded order. Only the slice that the budget cuts is ordered row by row.
SLICES = 4096


def word_count(text: str) -> Column:
    """Words between white space, as a stand-in for tokens where no token count is at hand."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def _same(left: list[str], right: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (F.col(x).eqNullSafe(F.col(y)) for x, y in zip(left, right)), F.lit(True))


def _path_weight(names: list[str], weights: dict[tuple, float]) -> Column:
    """The weight given for the group that ``names`` lead to; 1 where none is given."""
    out = F.lit(1.0)
    for path, weight in weights.items():
        if len(path) == len(names):
            out = F.when(reduce(lambda a, b: a & b, (F.col(n).eqNullSafe(F.lit(v)) for n, v in zip(names, path))), F.lit(float(weight))).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, names: list[str], budget: float, weights: dict[tuple, float], max_epochs: int) -> DataFrame:
    """``leaves`` (names, tokens) with the column ``target``: the tokens to take from each leaf."""
    open_path = reduce(lambda a, b: a & b, (_path_weight(names[:d], weights) > 0 for d in range(1, len(names) + 1)))
    leaves = leaves.withColumn("capacity", F.when(open_path, F.col("tokens") * max_epochs).otherwise(0).cast("double"))
    given = None
    for depth in range(1, len(names) + 1):
        here, above = names[:depth], names[: depth - 1]
        nodes = leaves.groupBy(*here).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _path_weight(here, weights))
        if given is None:
            nodes = nodes.withColumn("share", F.lit(float(budget)))
        else:
            parents = given.select(*(F.col(c).alias(f"{c}_above") for c in above), F.col("target").alias("share"))
            nodes = nodes.join(parents, _same(above, [f"{c}_above" for c in above])).select(*here, "capacity", "weight", "share")
        # Children fill up in the order in which a rising common level reaches their capacity.
        # The level that spends the parent's budget is the highest that any child sees when its turn comes.
        family = Window.partitionBy(*above)
        turn = family.orderBy((F.col("capacity") / F.nullif("weight", F.lit(0.0))).asc_nulls_last(), *here)
        filled = F.coalesce(F.sum("capacity").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(turn.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("share") - filled) / F.nullif(open_weight, F.lit(0.0)))
        target = F.least("capacity", F.greatest(F.lit(0.0), F.coalesce(F.max("level").over(family), F.lit(0.0))) * F.col("weight"))
        given = nodes.withColumn("target", target)
    return given.select(*names, "target").join(leaves.select(*(F.col(n).alias(f"{n}_leaf") for n in names), "tokens"), _same(names, [f"{n}_leaf" for n in names])).select(
        *names, "tokens", "target"
    )


def mix_sources(
    docs: DataFrame,
    levels: tuple[str, ...],
    weights: dict[tuple, float] | None = None,
    budget: float | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
    text: str = "text",
    doc_id: str = "doc_id",
    epoch: str | None = "epoch",
) -> DataFrame:
    """The input's rows, each as often as it is taken, with its number from 0 in a column named by ``epoch``, if any.

    ``weights`` maps paths such as ``("en",)`` or ``("en", "web")`` to weights
    among siblings. ``budget`` is in tokens; without it, ``budget_share`` of all
    tokens. ``tokens`` counts a row's tokens (default: its words).
    """
    names = [f"level_{i}" for i in range(len(levels))]
    sizes = durable(
        docs.select(F.col(doc_id).alias("id"), (word_count(text) if tokens is None else tokens).alias("tokens"), *(F.col(c).alias(n) for n, c in zip(names, levels)))
    )
    leaves = durable(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    if budget is None:
        budget = budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    targets = leaf_budgets(leaves, names, budget, weights or {}, max_epochs)
    leaf = [f"{n}_leaf" for n in names]
    plan = durable(
        targets.select(
            *(F.col(n).alias(x) for n, x in zip(names, leaf)),
            F.least(F.lit(max_epochs), F.floor(F.col("target") / F.greatest("tokens", F.lit(1)))).cast("int").alias("whole_epochs"),
            "target",
            F.col("tokens").alias("leaf_tokens"),
        ).withColumn("rest", F.col("target") - F.col("whole_epochs") * F.col("leaf_tokens"))
    )
    place = F.xxhash64(F.lit(seed), F.col("whole_epochs"), F.col("id"))
    slice_of = F.pmod(F.shiftright(place, 40), F.lit(SLICES))
    ordered = sizes.join(plan, _same(names, leaf)).select(*leaf, "rest", "tokens", slice_of.alias("slice"), place.alias("place"))
    by_slice = ordered.groupBy(*leaf, "slice").agg(F.sum("tokens").alias("slice_tokens"), F.first("rest").alias("rest"))
    upto = F.sum("slice_tokens").over(Window.partitionBy(*leaf).orderBy("slice"))
    # The first slice that does not fit whole; where all fit, there is none.
    cut = by_slice.withColumn("upto", upto).where(F.col("upto") > F.col("rest")).groupBy(*leaf).agg(F.min_by(F.struct("slice", (F.col("upto") - F.col("slice_tokens")).alias("before")), "slice").alias("cut"))
    cut = cut.select(*(F.col(x).alias(f"{x}_cut") for x in leaf), "cut.*").withColumnRenamed("slice", "cut_slice")
    in_cut = ordered.join(cut, _same(leaf, [f"{x}_cut" for x in leaf]) & (F.col("slice") == F.col("cut_slice")))
    running = F.col("before") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    last = in_cut.withColumn("running", running).where(F.col("running") <= F.col("rest")).groupBy(*leaf).agg(F.max("place").alias("last_place"))
    last = last.select(*(F.col(x).alias(f"{x}_last") for x in leaf), "last_place")
    plan = (
        plan.join(cut.drop("before"), _same(leaf, [f"{x}_cut" for x in leaf]), "left")
        .join(last, _same(leaf, [f"{x}_last" for x in leaf]), "left")
        .select(*leaf, "whole_epochs", "rest", "cut_slice", "last_place")
    )
    # Stored, the plan is of known size. Where it is small, as a rule, texts are not shuffled for it.
    plan = written(plan, "mix-plan")
    rows = packed(docs, id=F.col(doc_id), **{n: F.col(c) for n, c in zip(names, levels)}).join(plan, _same(names, leaf))
    taken_again = (F.col("rest") > 0) & (
        F.col("cut_slice").isNull() | (slice_of < F.col("cut_slice")) | ((slice_of == F.col("cut_slice")) & F.coalesce(place <= F.col("last_place"), F.lit(False)))
    )
    times = F.col("whole_epochs") + taken_again.cast("int")
    taken = rows.withColumn("times", times).where("times > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("times") - 1)))
    return unpacked(taken, *([] if epoch is None else [F.col("_epoch").alias(epoch)]))


# Weights of the languages; sources within a language count alike.
LANGUAGE_WEIGHTS = {("en",): 4.0, ("de",): 2.0, ("fr",): 2.0, ("es",): 2.0}


def mixed_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """As many tokens as the corpus has, spread over languages and sources by weight, repeating a document up to three times."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    tokens = token_count(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mixed = mix_sources(docs, ("lang", "source"), LANGUAGE_WEIGHTS, max_epochs=3, seed=7, tokens=tokens)
    return mixed.select("doc_id", "epoch", "lang", "source")
