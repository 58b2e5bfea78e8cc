"""How the sources of each language differ in their words.

For every language and source the share of each common term is compared with its
share in the language's other sources and in the whole language. Shares are
whole billionths, with one occurrence added to every term, and differences are
summed as squares over the expected share.

Terms are counted per task before anything is shuffled, so a source with a third
of all rows is no heavier than others afterwards. One row per language and term
holds the counts in all sources; pairs of sources are summed up over such rows in
blocks, a table of sources by sources per language and task.

The terms that mark a source most are found without sorting all of them. More
occurrences in the source, fewer in the language and an earlier spelling never
lower a term's place. So a term that ``k`` others beat or equal in all three is
not among the first ``k``. Each task keeps the others (a *skyband*), these meet
and are reduced again, and what is left is ranked exactly.

Null texts, languages and sources count as empty ones. Repeated rows count each
for itself. A group without common terms is compared like any other; a language
without any has differences of 0. Other columns of the input play no part,
whatever their names. An empty input gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hsledger.llm.batches import pieces
from hsledger.llm.rows import text_or_empty
from hsledger.sources.tables import table_path, written

# Terms are ASCII letters and everything beyond ASCII. In UTF-8 that is a choice of bytes; small letters count for capitals.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
# Bytes of a text that are split into terms at once, and terms that a task counts before it passes them on.
CHUNK_BYTES, HELD_TERMS = 1_000_000, 500_000
BILLION = 10**9
# Rows that come before a skyband is reduced again.
HELD_ROWS = 100_000
# Numbers held at once when terms are compared between sources.
BLOCK = 2_000_000


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8; those of a huge one in several lists, cut between terms."""
    text, start = text.translate(TERM_BYTES), 0
    while len(text) - start > CHUNK_BYTES:
        stop = text.find(b" ", start + CHUNK_BYTES)
        if stop < 0:
            break
        yield text[start:stop].split()
        start = stop
    yield text[start:].split()


def count_terms(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs; a term may have several rows. ``docs`` has lang, source and text."""

    def passed_on(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, documents) in held.items():
            group = [pa.repeat(pa.scalar(name, pa.string()), len(n)) for name in (lang, source)]
            terms = pa.array(n, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*group, terms, pa.array(n.values(), pa.int64()), pa.array([documents[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def run(batches):
        held = {}
        for piece in pieces(batches, "text"):
            for lang, source, text in zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist(), piece.column("text").cast(pa.binary()).to_pylist()):
                n, documents = held.setdefault((lang, source), (Counter(), Counter()))
                different = set()
                for terms in text_terms(text):
                    n.update(terms)
                    different.update(terms)
                documents.update(different)
            if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
                yield from passed_on(held)
                held = {}
        yield from passed_on(held)

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def common_terms(counts: DataFrame, least_docs: int) -> DataFrame:
    """Per lang and term in at least ``least_docs`` documents: its ``lang_n`` and the ``sources`` (source, n) that have it."""
    # Dealt by language and term, the rows are in place for both groupings.
    per_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    per_term = per_source.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("sources"))
    return per_term.where(F.col("docs") >= least_docs).drop("docs")


def billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 and the whole billionths that ``count`` and one more are of ``total``, by long division within 64 bits."""
    digit, rest = np.divmod(count + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        digit = digit * 1000 + more
    return digit + 1


def pair_differences(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, the difference summed over the language's terms.

    A task holds one number for every pair of sources of a language, as the result does.
    """
    profile = groups.groupBy("lang", "lang_terms").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("profile"))
    rows = profile.join(terms.select("lang", "sources"), "lang", "left")

    def run(batches):
        sums, known = {}, {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                of_lang = batch.filter(pa.array(langs == lang))
                if lang not in known:
                    line = of_lang.column("profile")[0].as_py()
                    # Every count is raised by one, so a total grows by the number of terms.
                    totals = np.array([g["total"] for g in line], np.int64) + of_lang.column("lang_terms")[0].as_py()
                    known[lang] = {g["source"]: i for i, g in enumerate(line)}, totals
                    sums[lang] = np.zeros((len(line), len(line)), np.int64)
                place, totals = known[lang]
                counted = of_lang.column("sources").filter(of_lang.column("sources").is_valid())
                step = max(1, BLOCK // len(place))
                for start in range(0, len(counted), step):
                    some = counted.slice(start, step)
                    flat = some.flatten()
                    owner = np.repeat(np.arange(len(some)), some.value_lengths())
                    n = np.zeros((len(some), len(place)), np.int64)
                    n[owner, [place[s] for s in flat.field("source").to_pylist()]] = flat.field("n").to_numpy()
                    share = billionths(n, totals)
                    for i in range(len(place)):
                        apart = share[:, i : i + 1] - share
                        sums[lang][i] += (apart * apart // share).sum(axis=0)
        for lang, table in sums.items():
            names = list(known[lang][0])
            for i, source in enumerate(names):
                others = [j for j in range(len(names)) if j != i]
                columns = [pa.array([lang] * len(others), pa.string()), pa.array([source] * len(others), pa.string()), pa.array([names[j] for j in others], pa.string()), pa.array(table[i, others], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return rows.mapInArrow(run, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def in_skyband(more: np.ndarray, less: np.ndarray, name: np.ndarray, k: int) -> np.ndarray:
    """Whether fewer than ``k`` rows are at least as good in all three: greater ``more``, smaller ``less`` and ``name``."""
    order = np.lexsort((name, less, -more))
    less, name = less[order], name[order]
    kept = np.zeros(len(order), bool)
    # Whatever beats a row stands before it, and if k rows do, then k rows of the skyband do.
    for start in range(0, len(order), 256):
        here = slice(start, start + 256)
        before = np.flatnonzero(kept[:start])
        better = (less[before] <= less[here, None]) & (name[before] <= name[here, None])
        among = (less[here] <= less[here, None]) & (name[here] <= name[here, None])
        kept[here] = better.sum(axis=1) + np.tril(among, -1).sum(axis=1) < k
    mask = np.zeros(len(order), bool)
    mask[order[kept]] = True
    return mask


def skybands(rows: DataFrame, k: int) -> DataFrame:
    """The rows (lang, source, item, n, lang_n and more) of each partition that fewer than ``k`` others of their group there beat."""

    def reduced(frames: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(frames, ignore_index=True)
        more, less, spelling = frame["n"].to_numpy(), frame["lang_n"].to_numpy(), pd.factorize(frame["item"], sort=True)[0]
        kept = np.zeros(len(frame), bool)
        for at in frame.groupby(["lang", "source"], sort=False).indices.values():
            kept[at] = in_skyband(more[at], less[at], spelling[at], k)
        return frame[kept]

    def run(frames):
        held, left, new = [], 0, 0
        for frame in frames:
            held.append(frame)
            new += len(frame)
            # Reduced whenever as many rows have come as were left, so the work stays in proportion.
            if new > max(left, HELD_ROWS):
                held = [reduced(held)]
                left, new = len(held[0]), 0
        if held:
            yield reduced(held)

    return rows.mapInPandas(run, rows.schema)


def marking_terms(terms: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """lang, source, item (a term more frequent in the source than in its language), value and rank up to ``k``."""
    # The same whole billionths as above, in decimals.
    share = lambda n, total: F.expr(f"1 + ({n} + 1BD) * {BILLION}BD div ({total} + lang_terms)")
    counts = terms.select("lang", F.inline("sources"), F.col("term").alias("item"), "lang_n").join(groups, ["lang", "source"])
    shares = counts.select("lang", "source", "item", "n", "lang_n", share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q"))
    # What beats a term that is more frequent in its source is so too.
    marks = shares.where("p > q").select("lang", "source", "item", "n", "lang_n", F.expr("(p - q) * (p - q) div q").alias("value"))
    best = skybands(skybands(marks, k).repartition("lang", "source"), k)
    return _ranked(best.select("lang", "source", "item", "value")).where(F.col("rank") <= k)


def _ranked(rows: DataFrame) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def source_divergence(docs: DataFrame, least_docs: int = 3, k: int = 200, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` compares a source with each other one of its language; part
    ``term`` lists the ``k`` terms that mark it most within its language.
    """
    named = docs.select(text_or_empty(lang).alias("lang"), text_or_empty(source).alias("source"), text_or_empty(text).alias("text"))
    terms = written(common_terms(count_terms(named), least_docs), "terms")
    totals = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("lang_terms"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = written(groups, "groups")
    pairs = _ranked(pair_differences(terms, groups)).withColumn("part", F.lit("pair"))
    marks = marking_terms(terms, groups, k).withColumn("part", F.lit("term"))
    return pairs.unionByName(marks).select("lang", "source", "part", "item", "value", "rank")


def diverging_sources(spark, tables_dir: str) -> DataFrame:
    """Every source of the documents against its language's other sources and common terms."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
