"""Drawing the documents that resemble a target collection.

Words and runs of words are hashed into buckets. A bucket's *gain* is the log of
how much more often it occurs in the target texts than in the corpus, and a
document's weight is the mean gain of its runs. Weights get seeded Gumbel noise,
so that taking the highest scores draws documents without replacement with
chances that follow their weights.

The gains are one array of fixed size that every task applies to its documents.
The lowest score drawn is found by bisection: jobs that only count the stored
scores above some values narrow it down, and where many documents share it, the
same search over their doc_ids settles which of them are drawn. Only the drawn
rows are sorted, in ranges spread over the cluster.

Null texts have no words, no runs and the weight 0. Ties go to the smaller
doc_id, null ones last; of rows repeated under one doc_id, as many are drawn as
fit. Columns of the input other than text and doc_id play no part, whatever
their names. Without documents the result is empty; without target texts the
gains only reflect the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hsledger.llm.rows import text_or_empty
from hsledger.sources.tables import table_path, written

# Words are ASCII letters, digits and everything beyond ASCII. Small letters count for capitals.
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
APART = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
# Values whose counts one job of the search takes at once.
CUTS = 15
LOWEST = -(1 << 63)
# Rows before this bit of an increasing id are numbered within their partition.
ROW_BITS = 33


def number_array(values: Iterable[int]) -> Column:
    """An array of whole numbers as one constant, however long."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def hashed_runs(docs: DataFrame, text: str, doc_id: str, longest: int, buckets: int) -> DataFrame:
    """doc_id, ``n_words`` and the bucket of every run of up to ``longest`` words."""
    # Splitting at blanks is several times faster than matching words with a pattern.
    spaced = F.translate(text_or_empty(text), CAPITALS + APART, SMALL + " " * len(APART))
    worded = docs.select(F.col(doc_id).alias("doc_id"), F.array_remove(F.split(spaced, " "), "").alias("words"))
    size = F.size("words")

    def runs_of(n: int) -> Column:
        starts = F.when(size >= n, F.sequence(F.lit(1), size - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice("words", i, n), " "))

    runs = F.concat("words", *(runs_of(n) for n in range(2, longest + 1)))
    hashed = F.transform(runs, lambda run: (F.crc32(run.cast("binary")) % buckets).cast("int"))
    return worded.select("doc_id", size.alias("n_words"), hashed.alias("runs"))


def _bucket_counts(hashed: DataFrame, buckets: int) -> list[int]:
    counts = [0] * buckets
    for bucket, n in hashed.select(F.explode("runs").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log of how much likelier each bucket is in the target, every count raised by one."""
    in_corpus, in_target = sum(corpus) + len(corpus), sum(target) + len(target)
    return [math.floor(1000 * math.log(float((t + 1) * in_corpus) / float((s + 1) * in_target))) for s, t in zip(corpus, target)]


def importance_scores(
    docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features (runs), weight and score; ``target`` has its texts in the same column."""
    hashed = hashed_runs(docs, text, doc_id, longest, buckets)
    wanted = hashed_runs(target.select(F.lit(None).alias("doc_id"), F.col(text).alias("text")), "text", "doc_id", longest, buckets)
    gains = number_array(bucket_gains(_bucket_counts(hashed, buckets), _bucket_counts(wanted, buckets)))
    total = F.aggregate("runs", F.lit(0).cast("long"), lambda so_far, bucket: so_far + F.get(gains, bucket))
    summed = hashed.select("doc_id", "n_words", F.size("runs").cast("long").alias("n_features"), total.alias("total"))
    n = F.greatest("n_features", F.lit(1))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("long") + 0.5) / float(1 << 32))))
    weighed = summed.select("doc_id", "n_words", "n_features", ((F.col("total") - F.pmod("total", n)) / n).cast("long").alias("weight"))
    return weighed.withColumn("score", F.col("weight") + noise)


def lowest_of_highest(rows: DataFrame, value: Column, wanted: int) -> int:
    """The greatest whole number that at least ``wanted`` rows reach with ``value``, found by counting; there must be so many rows."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    while low < high:
        cuts = sorted({low + (high - low) * i // (CUTS + 1) + 1 for i in range(CUTS + 1)})
        reached = rows.agg(*(F.count_if(value >= F.lit(cut)) for cut in cuts)).first()
        passed = sum(n >= wanted for n in reached)
        low, high = cuts[passed - 1] if passed else low, cuts[passed] - 1 if passed < len(cuts) else high
    return low


def draw_highest(scored: DataFrame, wanted: int, taking_part: Column) -> DataFrame:
    """``scored`` (doc_id, score and more, stored) with ``rank`` from 1 for the ``wanted`` highest scores, else null."""
    rows = scored.where(taking_part)
    if wanted <= 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    # Greater for smaller ids, without leaving the range of long.
    earliness = F.coalesce(F.bitwise_not(F.col("doc_id").cast("long")), F.lit(LOWEST))
    cut = lowest_of_highest(rows, F.col("score"), wanted)
    tied = rows.where(F.col("score") == cut)
    last = lowest_of_highest(tied, earliness, wanted - rows.where(F.col("score") > cut).count())
    drawn = F.coalesce(taking_part, F.lit(False)) & ((F.col("score") > cut) | ((F.col("score") == cut) & (earliness >= last)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    placed = scored.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = written(placed, "drawn")
    part = F.shiftright("place", ROW_BITS).cast("int")
    sizes = dict(placed.groupBy(part).count().collect())
    before = [0]
    for i in range(max(sizes)):
        before.append(before[-1] + sizes.get(i, 0))
    rank = F.get(number_array(before), part) + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1
    ranked = placed.select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return ranked.unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, **options) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_features, weight, score and, for ``percent`` of the documents of ``least_words`` or more, rank."""
    scored = written(importance_scores(docs, target, **options), "importance")
    long_enough = F.col("n_words") >= least_words
    return draw_highest(scored, percent * scored.where(long_enough).count() // 100, long_enough)


def resampled_documents(spark, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it in order."""
    docs, target = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
