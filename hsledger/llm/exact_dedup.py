"""Exact duplicates: rows grouped by a 128-bit content hash and by the bytes behind it.

Spark's grouping compares the grouped text itself, so two texts that share a
hash stay apart. Each task first reduces its own rows to one per text, so a
text with very many copies crosses the network once per task.

Null texts count as empty. Rows without an id never outrank rows with one.
Rows repeated under one id and text are one document to ``mark_copies`` (they
share one mark); ``drop_copies`` returns a single row for each text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hsledger.llm.rows import ROW, packed, text_or_empty
from hsledger.sources.tables import table_path

# What exact_copies returns, for rows whose ids are distinct.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       coalesce(doc_id = max(doc_id) OVER same, false) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _hash_128(content: Column) -> Column:
    return F.unhex(F.md5(content))


def distinct_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per distinct text: content_hash, text_sha256, keep_id and group_size."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    return (
        docs.select(F.col(doc_id).alias("id"), text_or_empty(text).alias("content"))
        .groupBy(_hash_128(F.col("content")).alias("content_hash"), "content")
        .agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content_hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size")
    )


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows find their group by both hashes, so no text is shuffled for it.
    """
    content = text_or_empty(text)
    keys = ["content_hash", "text_sha256"]
    rows = docs.select(F.col(doc_id).alias("doc_id"), _hash_128(content).alias(keys[0]), F.sha2(content, 256).alias(keys[1]))
    return rows.join(distinct_texts(docs, text, doc_id, keep), keys).select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"
    )


def _orderable(kind: T.DataType) -> bool:
    if isinstance(kind, T.StructType):
        return all(_orderable(f.dataType) for f in kind)
    if isinstance(kind, T.ArrayType):
        return _orderable(kind.elementType)
    return not isinstance(kind, (T.MapType, T.VariantType))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """The input's columns, one row per distinct text: that with the smallest (or largest) id.

    Among rows with the same id and text, the other columns' order decides.
    """
    others = [F.col(f"{ROW}.`{f.name}`") for f in docs.schema if f.name not in (text, doc_id) and _orderable(f.dataType)]
    key = F.col(f"{ROW}.`{doc_id}`")
    missing_last = key.isNull() if keep == "smallest" else key.isNotNull()
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    rows = packed(docs, content=text_or_empty(text))
    # The text is a grouping key, so the carried row holds only whether it was null.
    carried = F.col(ROW).withField(f"`{text}`", F.when(F.col(f"{ROW}.`{text}`").isNull(), "")).alias(ROW)
    best = (
        rows.select("content", carried)
        .groupBy(_hash_128(F.col("content")).alias("content_hash"), "content")
        .agg(pick(F.col(ROW), F.struct(missing_last, key, *others)).alias(ROW))
    )
    restored = F.when(F.col(f"{ROW}.`{text}`").isNull(), F.col("content"))
    return best.select(*(restored.alias(c) if c == text else F.col(f"{ROW}.`{c}`") for c in docs.columns))


def exact_copies(spark, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts; the largest doc_id stays."""
    return mark_copies(spark.read.parquet(table_path(tables_dir, "documents")), keep="largest")
