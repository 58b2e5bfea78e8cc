"""Similarity join of texts by the Jaccard similarity of their word shingles.

Every set of shingles gets a *parity sketch*: the shingles are dealt by hash
into segments, and a segment is the XOR of its shingles' hashes. A shingle that
only one of two sets has changes one segment, so the number of differing
segments is never more than the symmetric difference of the sets. Similar sets
differ in at most a seventh of their joint size; with more segments than that,
some must agree (pigeonhole), and agreeing segments are found by an equi-join.
The number of segments follows the size band of the larger set, and a set also
takes part in the next band if it can have a partner there.

Long texts have thousands of segments. Of these, and of repeated deals for short
texts, a fixed number is joined. Two sets at the threshold agree on nearly half
of them; that they agree on fewer than nine has a probability under 1e-12, as
rare as a collision of the hashes. So pairs count from five common segments on.

Some segments are *hot*: very many texts share them, because they are near
copies or hold the same passages. No pairs are formed there. Similar texts with
fewer than five other common segments have at least five hot ones. Texts with so
many are sketched again with more and fuller segments, which only near copies
share. Where even these are hot, texts are compared with one member of each
segment. Every round takes other segments, until one adds links for less than a
hundredth of the texts. That joins large groups cheaply. Links still missing between these texts are then
found by an exact join on the shingles that different groups share. There, sets
are told apart by where they differ from one central set, not by what they all have.

Before the sets of a pair are brought together, their *parity bits* are
compared: 512 bits, each telling whether an odd number of shingles fell on it. A
shingle that only one set has flips one bit, so sets with more differing bits
than similar sets may have differing shingles need no further look. This never
loses a link. Sets of more than about a thousand shingles mostly pass.

Every pair left is verified on the complete sets. Texts with equal sets are one
node throughout and count once in every segment; sets are told apart by 64-bit
hashes.

Null and blank texts have no shingles and no links. Rows repeated under one id
count as one document with the component of any of them. Rows without an id get
no component. An empty input gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hsledger.llm.batches import pieces
from hsledger.llm.components import components
from hsledger.llm.rows import text_or_empty
from hsledger.llm.shingles import mixed, shingle_sets
from hsledger.sources.tables import results_only, table_path, written

# Segments shared by more sets are hot. Pairs count from SHARED common segments on.
HOT, SHARED = 24, 5
# Parity bits of a set, in words of 64 bits.
BIT_WORDS = 8
# Members of hot segments are compared over this part of the segments in each round.
ROUNDS = 16


@dataclass(frozen=True)
class Sketch:
    """``density`` segments per shingle of the largest set in a band, of which ``keys`` are joined."""

    density: float
    keys: int


FINE = Sketch(density=0.44, keys=96)
# Fuller segments agree with a probability over one eighth at the threshold.
FULL = Sketch(density=0.143, keys=400)


def sketch_keys(sizes: np.ndarray, shingles: np.ndarray, sketch: Sketch) -> tuple[np.ndarray, np.ndarray]:
    """The join keys of all sets (one after the other in ``shingles``) and how many each set has."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own_band = np.floor(np.log2(np.maximum(sizes, 1))).astype(np.int64)
    found_keys, found_owner = [], []
    for step in (0, 1):
        band = own_band + step
        # A partner is at most a third larger.
        takes_part = (sizes > 0) & ((step == 0) | (4 * sizes // 3 >= 1 << band))
        largest = (2 << band) - 1
        # With fewer than three segments, a single shingle more would change all of a short text's.
        segments = np.maximum(3, np.round(sketch.density * largest)).astype(np.int64)
        if sketch is FINE:
            segments = np.maximum(segments, 2 * largest // 7 + 1)
        # In the smallest bands only equal sets are similar, and these are one node already.
        wanted = np.where(2 * largest // 7 == 0, 0, sketch.keys)
        inside = takes_part[owner]
        of, what, deal = owner[inside], shingles[inside], 0
        parity = np.zeros(len(sizes) * sketch.keys, np.uint64)
        while len(of):
            dealt = mixed(what + np.uint64(7919 * deal + 1))
            segment = ((dealt >> np.uint64(32)) * segments[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + deal * segments[of]
            joined = segment < wanted[of]
            np.bitwise_xor.at(parity, of[joined] * sketch.keys + segment[joined], mixed(dealt[joined]))
            deal += 1
            again = (deal * segments < wanted)[of]
            of, what = of[again], what[again]
        filled = np.flatnonzero(parity)
        place = (band[filled // sketch.keys] * sketch.keys + filled % sketch.keys).astype(np.uint64)
        found_keys.append(mixed(parity[filled] ^ mixed(place + np.uint64(1))))
        found_owner.append(filled // sketch.keys)
    keys, of = np.concatenate(found_keys), np.concatenate(found_owner)
    order = np.argsort(of, kind="stable")
    return keys[order], np.bincount(of, minlength=len(sizes))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))


def set_ids(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One 64-bit number per set; equal sets have equal numbers."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(5)))])
    ends = np.cumsum(sizes)
    return mixed(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """id, node, n_shingles and join keys of every row of ``docs`` (id, text)."""

    def run(batches):
        for piece in pieces(batches, "text"):
            sizes, shingles = shingle_sets(piece.column("text"))
            keys = _lists(*sketch_keys(sizes, shingles, FINE))
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(set_ids(sizes, shingles)), pa.array(sizes.astype(np.int64)), keys], ["id", "node", "n_shingles", "keys"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, node long, n_shingles long, keys array<long>")


def parity_bits(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """``BIT_WORDS`` words of parity bits for each set; two sets differ in at most as many bits as shingles."""
    dealt = mixed(shingles + np.uint64(11)) % np.uint64(64 * BIT_WORDS)
    word = np.repeat(np.arange(len(sizes)), sizes) * BIT_WORDS + (dealt >> np.uint64(6)).astype(np.int64)
    bits = np.zeros(len(sizes) * BIT_WORDS, np.uint64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (dealt & np.uint64(63)))
    return bits


def _may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets, each given as a struct of ``size`` and ``bits``, can share ``percent`` of their union."""
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    differing = reduce(add, (F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BIT_WORDS)))
    alike = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return alike & (differing * (100 + percent) <= (size_a + size_b) * (100 - percent))


def _sets(docs: DataFrame) -> DataFrame:
    """node, its sorted shingles, and their number and parity bits as ``brief``, for every row of ``docs`` (node, text)."""

    def run(batches):
        for piece in pieces(batches, "text"):
            sizes, shingles = shingle_sets(piece.column("text"))
            same = pa.array(set_ids(sizes, shingles) == piece.column("node").to_numpy())
            bits = _lists(parity_bits(sizes, shingles), np.full(len(sizes), BIT_WORDS))
            brief = pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), bits], ["size", "bits"])
            yield pa.RecordBatch.from_arrays([piece.column("node"), _lists(shingles, sizes), brief], ["node", "shingles", "brief"]).filter(same)

    return docs.mapInArrow(run, "node long, shingles array<long>, brief struct<size: long, bits: array<long>>")


def _stored(df: DataFrame) -> DataFrame:
    return written(df, "jaccard")


def _members(keys: DataFrame) -> DataFrame:
    """(key, node, n) for the keys that several nodes share, with the number of these nodes.

    ``keys`` holds (key, node), once per copy. Most keys belong to one node and end in the first grouping.
    """
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = _stored(keys.join(shared.select("key"), "key").distinct())
    return _stored(members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key"))


def _candidates(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that share enough cold keys, and the nodes that may have partners on hot keys alone."""
    cold = members.where(F.col("n") <= HOT).select("key", "node")
    pairs = (
        cold.select("key", F.col("node").alias("a"))
        .join(cold.select("key", F.col("node").alias("b")), "key")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") >= SHARED)
        .select("a", "b")
    )
    poor = members.where(F.col("n") > HOT).groupBy("node").agg(F.count("*").alias("hot")).where(F.col("hot") >= SHARED).select("node")
    return pairs, poor


def _likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and parity bits allow enough similarity."""
    one, other = (sets.select(F.col("node").alias(x), F.col("brief").alias(f"brief_{x}")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").where(_may_be_similar("brief_a", "brief_b", percent)).select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    small, large = F.least(F.size("set_a"), F.size("set_b")), F.greatest(F.size("set_a"), F.size("set_b"))
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(100 * small >= percent * large)
    )
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (small + large - shared)).select("a", "b")


def _first_look(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """id, node and n_shingles of every row, and what ``_candidates`` finds by their sketches."""
    rows = _stored(sketched(texts))
    return rows.drop("keys"), *_candidates(_members(rows.where("id IS NOT NULL").select("node", F.explode("keys").alias("key"))))


def _fuller_look(sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What ``_candidates`` finds by fuller sketches of ``sets``, and the members (key, node) of their hot keys."""

    def full(batches):
        for piece in pieces(batches, "shingles"):
            shingles = piece.column("shingles")
            sizes = np.diff(shingles.offsets.to_numpy())
            again = sketch_keys(sizes, shingles.flatten().to_numpy().view(np.uint64), FULL)
            yield pa.RecordBatch.from_arrays([piece.column("node"), _lists(*again)], ["node", "keys"])

    fuller = sets.select("node", "shingles").mapInArrow(full, "node long, keys array<long>")
    members = _members(_stored(fuller).select("node", F.explode("keys").alias("key")))
    return *_candidates(members), members.where(F.col("n") > HOT).select("key", "node")


def _links(texts: DataFrame, rows: DataFrame, pairs: DataFrame, poor: DataFrame, percent: int) -> DataFrame:
    """All links (a, b) between nodes needed to connect similar sets, from the results of ``_first_look``."""
    spark = texts.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(poor).distinct()
    one_each = rows.join(wanted, "node").groupBy("node").agg(F.min("id").alias("id"))
    sets = _stored(_sets(texts.join(one_each, "id").select("node", "text")))
    more_pairs, still_poor, hot = results_only(spark, lambda: _fuller_look(sets.join(poor, "node")), "jaccard")
    likely = _stored(_likely(pairs.union(more_pairs).distinct(), sets, percent))
    links = _stored(_verified(likely, sets, percent))
    return _link_hot(hot, links, _stored(sets.join(still_poor, "node")), percent)


def _link_hot(members: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Adds links between those members of hot keys that are in ``sets``, comparing each with one member per key and round."""
    few, turn = sets.count() // 100, 0
    while not sets.isEmpty():
        groups = components(links).withColumnRenamed("component", "group")
        taken = members.where(F.pmod("key", F.lit(ROUNDS)) == turn % ROUNDS)
        labelled = sets.select("node").join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"))
        # Stored because it is read twice: for the member of each key to compare with, and for all others.
        known = _stored(taken.join(labelled, "node").select("key", "node", "group"))
        # The first round compares with few nodes, which connects near copies; later ones with another node for each key.
        order = F.xxhash64("node", F.col("key") if turn else F.lit(0), F.lit(turn))
        one = known.groupBy("key").agg(F.min_by(F.struct("node", "group"), order).alias("one"))
        pairs = (
            known.join(one, "key")
            .where(F.col("group") != F.col("one.group"))
            .select(F.least("node", "one.node").alias("a"), F.greatest("node", "one.node").alias("b"))
            .distinct()
        )
        new = _stored(_verified(_likely(pairs, sets, percent), sets, percent))
        links, turn = _stored(links.union(new)), turn + 1
        if turn > 1 and new.count() <= few:
            groups = components(links).withColumnRenamed("component", "group")
            return _stored(links.union(_links_between(sets, groups, percent)))
    return links


def _links_between(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all ``groups`` (node, group) with similar ``sets`` between them.

    Similar sets of two groups share ``percent`` of the larger one, all of it
    shingles that are in several groups. A set with fewer of these has no such
    link. Of the others, two similar sets must share one of their rarest: as
    many as a set can lack of its shared shingles, and one more. All sets with
    such a shingle are compared with one of them, their center.
    """
    grouped = sets.join(groups, "node", "left").select("node", F.coalesce("group", "node").alias("group"), "brief.size", "shingles")
    words = _stored(grouped.select("node", "group", "size", F.explode("shingles").alias("shingle")))
    common = words.groupBy("shingle").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.count("*").alias("n")).where("first < last")
    needed = F.ceil(F.col("size") * percent / 100)
    rare = _stored(_rarest(words.join(common.select("shingle", "n"), "shingle"), ["node", "group", "size"], "shingle", needed))
    # The set with the fewest shingles of its own, and the most common ones, is nearest to what all have in common.
    center = F.min_by(F.struct("node", "group"), F.struct(F.col("size") - F.col("found"), -F.col("total"), "node")).alias("center")
    centers = rare.groupBy("shingle").agg(center, F.min("group").alias("first"), F.max("group").alias("last")).where("first < last")
    near = rare.join(centers.select("shingle", "center"), "shingle").select("node", "group", "center").distinct()
    return _links_around(near, sets, percent)


def _rarest(words: DataFrame, owner: list[str], word: str, needed: Column) -> DataFrame:
    """The rarest words (by ``n``) of every owner, one of which any other with ``needed`` of its words has too.

    Beside them stand the number of all words ``found`` for the owner and the ``total`` of their ``n``.
    """
    listed = words.groupBy(*owner).agg(F.sort_array(F.collect_list(F.struct("n", word))).alias("words"), F.sum("n").alias("total"))
    spare = (F.size("words") - needed).cast("int")
    rarest = listed.where(spare >= 0).select(*owner, "total", F.size("words").alias("found"), F.explode(F.slice("words", F.lit(1), spare + 1)).alias("rare"))
    return rarest.select(*owner, "found", "total", f"rare.{word}")


def _links_around(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between similar sets of different groups that have a center in common, or by way of it.

    ``near`` holds (node, group, center). Sets similar to their center are linked
    to it. In any other pair one set is *far*, not similar to the center. Where
    it is similar to a second set, both differ from the center in the same
    shingles: more than about half of those in which the second set does. Copies
    changed in places of their own have no such partner, however many they are.
    """
    apart = 100 - percent
    one = sets.select("node", "shingles")
    around = one.toDF("center", "around")
    both = near.select("node", "group", F.col("center.node").alias("center"), F.col("center.group").alias("center_group")).join(one, "node").join(around, "center")
    compared = _stored(
        both.select(
            "center", "center_group", "node", "group", F.size("shingles").alias("size"), F.size("around").alias("center_size"),
            F.concat(F.array_except("shingles", "around"), F.array_except("around", "shingles")).alias("differing"),
        ).withColumn("far", F.size("differing") * (100 + percent) > (F.col("size") + F.col("center_size")) * apart)
    )
    links = compared.where("NOT far AND group != center_group").select(F.least("node", "center").alias("a"), F.greatest("node", "center").alias("b"))
    # Similar sets differ in at most a part of either; what a set differs in beyond that, the other one does too.
    differing = F.size("differing")
    with_any = F.greatest(F.lit(1), F.ceil((differing * percent - F.col("size") * apart) / percent))
    with_far = F.floor((differing * (100 + percent) + (F.col("center_size") - F.col("size")) * apart) / (2 * (100 + percent))) + 1
    words = _stored(compared.select("center", "node", "group", "far", with_any.alias("with_any"), F.greatest(with_any, with_far).alias("with_far"), F.explode("differing").alias("word")))
    common = words.groupBy("center", "word").agg(F.min("group").alias("first"), F.max("group").alias("last"), F.count_if("far").alias("n")).where("first < last AND n > 0")
    words = _stored(words.join(common.select("center", "word", "n"), ["center", "word"]))
    far, other = (
        _rarest(some, ["center", "node", "group", needed], "word", F.col(needed))
        .join(sets.select("node", "brief"), "node")
        .select("center", "word", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "group", "brief")))
        for x, some, needed in (("a", words.where("far"), "with_any"), ("b", words, "with_far"))
    )
    different = (F.col("group_a") != F.col("group_b")) & _may_be_similar("brief_a", "brief_b", percent)
    pairs = far.join(other, ["center", "word"]).where(different).select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    return links.union(_verified(pairs, sets, percent)).distinct()


def similar_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two texts link when their sets share at least ``percent`` (75 or more) of their union.
    """
    if percent < 75:
        raise ValueError("the sketches are made for similarities of 75 percent or more")
    texts = docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("text"))
    spark = docs.sparkSession
    rows, pairs, poor = results_only(spark, lambda: _first_look(texts), "jaccard")
    groups = results_only(spark, lambda: (components(_links(texts, rows, pairs, poor, percent)),), "jaccard")[0]
    of_rows = rows.select("id", "node", "n_shingles").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = of_rows.where("n_shingles > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    # Texts without shingles stand alone.
    linked = of_rows.join(smallest, "group", "left")
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("id").isNotNull(), F.col("component_id"))).otherwise(F.col("id")).alias("component_id"))


def keep_one_of_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", percent: int = 75) -> DataFrame:
    """The input's rows and columns with only the smallest doc_id of every group of similar texts; rows without an id stay."""
    found = similar_texts(docs, text, doc_id, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(found, F.col(doc_id) == F.col("_dropped"), "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share three quarters of their five-word shingles."""
    return similar_texts(spark.read.parquet(table_path(tables_dir, "documents")))
