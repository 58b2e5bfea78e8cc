"""Training sequences cut from documents in lengths that are powers of two.

A document's tokens, closed by an end token, are cut by the binary digits of
their number: as many sequences of the greatest length as fit, then one for each
digit that is set. Every sequence holds tokens of one document alone, and none
needs padding, since batches are filled from sequences of equal length.

The result is dealt by length: sequences of one length lie together, in a seeded
order, so a reader fills its batches from neighbouring rows.

Null and empty texts are a single end token. Rows repeated under one doc_id, or
without one, are cut each for itself. Columns of the input other than text and
doc_id play no part, whatever their names. An empty input gives an empty result.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hsledger.llm.batches import pieces
from hsledger.llm.bpe import SPACE, byte_letters
from hsledger.llm.rows import text_or_empty
from hsledger.sources.tables import table_path, written

ID_BYTES = 4
# Closes every word in place of the vocabulary's end-of-word suffix; words hold no white space.
WORD_END = "\n"


class WordEncoder:
    """Encodes texts with a lower-case word vocabulary (JSON format of the ``tokenizers`` library) whose ids follow the order of merges."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        suffix = file["model"]["end_of_word_suffix"]
        byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(s for s in file["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", SPACE))
        spelled = lambda token: bytes(byte[c] for c in token.removesuffix(suffix)) + (WORD_END.encode() if token.endswith(suffix) else b"")
        ranks = {spelled(token): i for token, i in file["model"]["vocab"].items() if token not in self.special}
        self.merging = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; special tokens written in the text are read as such."""
        parts = self.special_text.split(text)
        return b"".join(struct.pack("<I", self.special[p]) if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))

    def _encode_plain(self, text: str) -> bytes:
        # Lower case letter by letter: a final sigma is written like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        words = WORD_END.join([*self.words.findall(text), ""])
        return self.merging.encode_to_numpy(words, disallowed_special=()).astype("<u4").tobytes()


@lru_cache(maxsize=2)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def closed_ids(docs: DataFrame, vocabulary_path: str, end_id: int) -> DataFrame:
    """doc_id and ``ids``, the packed token ids of ``text`` followed by ``end_id``."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        own, end = word_encoder(vocabulary.value), struct.pack("<I", end_id)
        for piece in pieces(batches, "text"):
            ids = pa.array([own.encode(t) + end for t in piece.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")


def binary_pieces(n: Column, longest: int) -> Column:
    """(start, length) of the pieces that ``n`` tokens are cut into, in the order of the text."""
    whole = F.floor(n / longest).cast("int")
    number = F.when(whole > 0, F.sequence(F.lit(0), whole - 1)).otherwise(F.array().cast("array<int>"))
    full = F.transform(number, lambda i: F.struct((i * longest).cast("long").alias("start"), F.lit(longest).cast("long").alias("length")))
    digits = F.array(*(F.lit(1 << k).cast("long") for k in reversed(range(longest.bit_length() - 1))))
    rest = F.transform(F.filter(digits, lambda d: n.bitwiseAND(d) > 0), lambda d: F.struct((n - n % (2 * d)).alias("start"), d.alias("length")))
    return F.concat(full, rest)


def pack_documents(
    docs: DataFrame, vocabulary_path: str, longest: int = 4096, end_id: int = 2, seed: int = 0, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Per sequence: doc_id, start, length, doc_tokens, checksum, sequence_id and its packed ``token_ids``.

    ``start`` counts the document's tokens before it; ``checksum`` is the CRC-32 of the packed ids.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the greatest length must be a power of two")
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    counted = closed_ids(texts, vocabulary_path, end_id).select("doc_id", "ids", (F.octet_length("ids") / ID_BYTES).cast("long").alias("doc_tokens"))
    cut = F.transform(
        binary_pieces(F.col("doc_tokens"), longest),
        lambda p: F.struct(
            p["start"].alias("start"),
            p["length"].alias("length"),
            F.substring("ids", (ID_BYTES * p["start"] + 1).cast("int"), (ID_BYTES * p["length"]).cast("int")).alias("token_ids"),
        ),
    )
    pieces = counted.select("doc_id", "doc_tokens", F.inline(cut)).withColumn("checksum", F.crc32("token_ids"))
    order = [F.col("length"), F.xxhash64(F.lit(seed), "doc_id", "start", "checksum"), F.col("doc_id"), F.col("start")]
    dealt = written(pieces, "sequences").repartitionByRange(*order).sortWithinPartitions(*order)
    return dealt.select("doc_id", "start", "length", "doc_tokens", "checksum", F.monotonically_increasing_id().alias("sequence_id"), "token_ids")


def packed_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document cut into sequences of at most 4,096 tokens of the lower-case word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), path)
    # A sequence holds one piece, which starts it.
    return packed.select("doc_id", "start", "length", F.col("checksum").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
