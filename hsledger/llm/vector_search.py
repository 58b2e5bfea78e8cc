"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards of bounded size, and each shard becomes one
KD-tree: median splits along the widest dimension, with a tight bounding box
around every node. Queries travel in blocks. A block first searches one shard,
which gives every query a k-th score to beat; all other shards are then searched
with that bound. A search opens boxes from the best possible score downwards
and stops where no box can reach the k-th score.

Vectors that are null or hold null, NaN or infinite components take no part.
Missing trailing components count as 0. A vector is no candidate for a query of
the same id. Equal scores rank by smaller id. Rows repeated under one id are
candidates of their own. Scores of whole-numbered vectors are exact while they
stay below 2**53.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hsledger.sources.tables import durable, table_path

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 512
LEAF_ROWS = 256


def usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of a list column, filled up with zeros to the longest."""
    lengths = np.diff(vectors.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def build_tree(ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> dict:
    """Points in leaf order with, per node, its box, its range of points and its first child (0 for leaves)."""
    order = np.arange(len(ids))
    low, high, ranges, child = [], [], [(0, len(ids))], [0]
    node = 0
    while node < len(ranges):
        start, stop = ranges[node]
        inside = points[order[start:stop]]
        low.append(inside.min(axis=0))
        high.append(inside.max(axis=0))
        widths = high[-1] - low[-1]
        if stop - start > leaf_rows and widths.any():
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(inside[:, widths.argmax()], middle)]
            child[node] = len(ranges)
            ranges += [(start, start + middle), (start + middle, stop)]
            child += [0, 0]
        node += 1
    return {"ids": ids[order], "points": points[order], "low": np.array(low), "high": np.array(high), "ranges": ranges, "child": child}


def search_tree(tree: dict, query_id: int, query: np.ndarray, limits: np.ndarray, k: int, to_beat: float) -> list[tuple[float, int]]:
    """The best (score, id) of one tree that reach ``to_beat``; ``limits`` holds the best possible score of every node."""
    best: list[tuple[float, int]] = []
    waiting = [(-limits[0], 0)]
    while waiting and -waiting[0][0] >= to_beat:
        node = heapq.heappop(waiting)[1]
        if first := tree["child"][node]:
            for part in (first, first + 1):
                if limits[part] >= to_beat:
                    heapq.heappush(waiting, (-limits[part], part))
            continue
        start, stop = tree["ranges"][node]
        scores = tree["points"][start:stop] @ query
        ids = tree["ids"][start:stop]
        good = np.flatnonzero((scores >= to_beat) & (ids != query_id))
        if len(good):
            good = good[np.lexsort((ids[good], -scores[good]))[:k]]
            best = sorted(best + list(zip(scores[good].tolist(), ids[good].tolist())), key=lambda x: (-x[0], x[1]))[:k]
            if len(best) == k:
                to_beat = max(to_beat, best[-1][0])
    return best


def search_block(tree: dict, ids: np.ndarray, queries: np.ndarray, to_beat: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """``search_tree`` for every query of a block."""
    width = max(queries.shape[1], tree["points"].shape[1])
    wide = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
    tree = tree | {n: wide(tree[n]) for n in ("points", "low", "high")}
    queries = wide(queries)
    limits = np.maximum(queries, 0) @ tree["high"].T + np.minimum(queries, 0) @ tree["low"].T
    limits += 1e-9 * np.abs(limits)  # never under a score because of rounding
    return [search_tree(tree, *args, k, bound) for *args, bound in zip(ids.tolist(), queries, limits, to_beat.tolist())]


def _packed_groups(rows: DataFrame, group: str, pack) -> DataFrame:
    """One row per group: the group and its pickled rows."""

    def one(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, vectors = (table.column(c).chunk(0) for c in ("id", "vector"))
        return pa.table({group: table.column(group)[:1], "packed": pa.array([pickle.dumps(pack(ids.to_numpy(), matrix(vectors)))], pa.binary())})

    return rows.groupBy(group).applyInArrow(one, f"{group} long, packed binary")


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, rows_per_shard: int = ROWS_PER_SHARD, queries_per_block: int = QUERIES_PER_BLOCK
) -> DataFrame:
    """query_id, rank from 1, id and score of the ``k`` best ``vectors`` for every one of ``queries`` (both: id long, vector)."""
    double = F.col("vector").cast("array<double>").alias("vector")
    vectors, queries = (df.select("id", double).where(usable(F.col("vector")) & F.col("id").isNotNull()) for df in (vectors, queries))
    shards, blocks = max(1, -(-vectors.count() // rows_per_shard)), max(1, -(-queries.count() // queries_per_block))
    deal = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n))
    trees = durable(_packed_groups(vectors.withColumn("shard", deal(shards)), "shard", build_tree))
    asked = durable(_packed_groups(queries.withColumn("block", deal(blocks)), "block", lambda ids, points: (ids, points))).withColumnRenamed("packed", "queries")

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, points = pickle.loads(row["queries"])
                to_beat = pickle.loads(row["to_beat"]) if row["to_beat"] else np.full(len(ids), -np.inf)
                found = search_block(pickle.loads(row["packed"]), ids, points, to_beat, k)
                bounds = np.array([f[-1][0] if len(f) == k else -np.inf for f in found])
                flat = [(q, i, s) for q, f in zip(ids.tolist(), found) for s, i in f]
                hits = [{"query_id": q, "id": i, "score": s} for q, i, s in flat]
                yield pa.RecordBatch.from_pylist([{"block": row["block"], "to_beat": pickle.dumps(bounds), "hits": hits}], schema)

    hit = pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("block", pa.int64()), ("to_beat", pa.binary()), ("hits", pa.list_(hit))])
    result = "block long, to_beat binary, hits array<struct<query_id long, id long, score double>>"
    visit = lambda df: df.join(trees, "shard").select("block", "queries", "to_beat", "packed").mapInArrow(search, result)
    home = F.pmod("block", F.lit(shards))
    first = durable(visit(asked.withColumn("shard", home).withColumn("to_beat", F.lit(None).cast("binary"))))
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != home))
    rest = visit(asked.join(first.select("block", "to_beat"), "block").withColumn("shard", others))
    hits = first.unionByName(rest).select(F.inline("hits"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on components in steps of 1/256."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x * 256).cast("double")))
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings")).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    found = top_k(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))
