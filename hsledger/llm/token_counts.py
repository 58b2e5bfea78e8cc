"""Counting tokens, with huge documents encoded in overlapping chunks.

A text up to ``chunk_chars`` long is encoded whole. A longer one is encoded in
chunks that overlap, so that no call holds more than a chunk's tokens. Two
neighbouring chunks are spliced where both have a token boundary that no text
before it can move: in front of white space that follows another character.
(The split pattern never joins what stands before such a place to what follows,
and what follows is split the same way whatever stands before.) Where the
overlap has no such place, it is widened and encoded again, up to the text's end.

Null texts count as empty: no bytes, no tokens. Special tokens written inside a
text count as one token each. Repeated rows are counted each for itself. An
empty input gives an empty result, and other columns play no part.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hsledger.llm.batches import pieces
from hsledger.llm.bpe import SPACE, byte_letters
from hsledger.llm.rows import text_or_empty
from hsledger.sources.tables import table_path

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200
# How the vocabulary's library splits text before merging, for byte-level models without a pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# White space in a row that the split pattern is not run over, as its look-ahead fails on a million characters.
LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")


@lru_cache(maxsize=2)
def encoding(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder with the byte-level vocabulary of a ``tokenizers`` JSON file, whose ids follow the order of merges."""
    file = json.loads(vocabulary)
    byte = {letter: b for b, letter in enumerate(byte_letters())}
    ranks = {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if all(c in byte for c in token)}
    special = {t["content"]: t["id"] for t in file["added_tokens"]}
    return tiktoken.Encoding("own", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if i not in special.values()}, special_tokens=special)


def _encode(own: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text. Long white space is merged on its own; its last character belongs to what follows, as in the split pattern."""
    tokens, start = [], 0
    for run in LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or text.startswith(tuple(own.special_tokens_set), run.end())
        stop = run.end() if ends else run.end() - 1
        tokens += own.encode(text[start : run.start()], allowed_special="all") + own._encode_single_piece(text[run.start() : stop])
        start = stop
    return tokens + own.encode(text[start:], allowed_special="all")


def boundaries(own: tiktoken.Encoding, text: str) -> tuple[np.ndarray, int]:
    """The byte offset at which each token starts, and the number of tokens."""
    tokens = _encode(own, text)
    sizes = np.fromiter((len(t) for t in own.decode_tokens_bytes(tokens)), np.int64, len(tokens))
    return np.cumsum(sizes) - sizes, len(tokens)


def _stable(text: str, start: int, stop: int) -> Iterator[int]:
    """Characters in front of which a token boundary depends on nothing before."""
    return (i for i in range(max(start, 1), stop) if text[i].isspace() and not text[i - 1].isspace() and text[i] not in "\x1c\x1d\x1e\x1f")


def count_tokens(own: tiktoken.Encoding, text: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> int:
    """The number of tokens of the whole text, never encoding much more than ``chunk_chars`` at once."""
    total, start = 0, 0
    while len(text) - start > chunk_chars:
        overlap = overlap_chars
        while True:
            middle, stop = start + chunk_chars, min(len(text), start + chunk_chars + overlap)
            here, _ = boundaries(own, text[start:stop])
            following, _ = boundaries(own, text[middle:stop])
            before = len(text[start:middle].encode())
            common = np.intersect1d(here - before, following)
            splice = next((i for i in _stable(text, middle + 1, stop) if len(text[middle:i].encode()) in common), None)
            if splice is not None or stop == len(text):
                break
            overlap *= 4
        if splice is None:
            return total + len(here)
        total += int(np.searchsorted(here, len(text[start:splice].encode())))
        start = splice
    return total + len(_encode(own, text[start:]))


def token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text", doc_id: str = "doc_id", limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens and whether it has more than ``limit`` tokens."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))

    def count(batches):
        own = encoding(vocabulary.value)
        for piece in pieces(batches, "text"):
            texts = piece.column("text")
            counts = pa.array([count_tokens(own, t) for t in texts.to_pylist()], pa.int64())
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(vocabulary_path: str, text: str = "text") -> Column:
    """The number of tokens of each row's text, as a column."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    def count(texts: pa.Array) -> pa.Array:
        own = encoding(vocabulary)
        return pa.array((count_tokens(own, t.as_py()) for t in texts), pa.int64())

    return F.arrow_udf(count, "long")(text_or_empty(text))


def counted_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens of the byte-level vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(spark.read.parquet(table_path(tables_dir, "documents")), path)
