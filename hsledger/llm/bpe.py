"""Byte-pair encoding and decoding by backtracking over longest token matches.

Merging pairs by rank gives each word one encoding, and a sequence of tokens is
that encoding exactly when every two neighbours are *compatible*: no merge would
have crossed the boundary between them before both were complete. So a word is
encoded from left to right: an Aho-Corasick automaton lists the tokens that
match at each position, the longest compatible one is taken, and a position
from which the word cannot be finished is never tried again. The work is linear
in the word's length. Decoding copies byte ranges out of one table of all
tokens by their offsets.

The vocabulary file (the JSON format of the ``tokenizers`` library; BPE models
with a split pattern and an end-of-word suffix) is read once where the job
starts and sent to the executors; its size does not depend on the data.

Null texts count as empty and give no tokens. Special tokens written inside a
text are read as these tokens. Repeated rows are encoded each for itself.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsledger.llm.batches import pieces
from hsledger.llm.rows import text_or_empty
from hsledger.sources.tables import table_path

# Unicode white space; Python's own notion of it also has the separators 1C to 1F.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PYTHON_ONLY_SPACE = re.compile("[\x1c-\x1f]")
# Stands for the end-of-word suffix, so that a word's end is one character.
WORD_END = "\n"
NEVER = 1 << 60
# What an encoder remembers: about so many bytes of words with their ids, and so many pairs of tokens.
REMEMBERED_BYTES, REMEMBERED_PAIRS = 100_000_000, 500_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable, else the next one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def pack_ids(tokens: list[int]) -> bytes:
    """Little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(tokens)}I", *tokens)


class Encoder:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        model = file["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.letters = byte_letters()
        self.end = WORD_END if suffix else ""
        steps = file["pre_tokenizer"].get("pretokenizers", [])
        self.words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split").replace(r"\s", SPACE))
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.special_text = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        inner = lambda token: token.removesuffix(suffix) + WORD_END if suffix and token.endswith(suffix) else token
        self.ids = {inner(token): i for token, i in model["vocab"].items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = (inner(p) for p in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = self.ids[left + right]
            a, b = self.ids[left], self.ids[right]
            if whole in self.parts or any(self.parts.get(x, (0, 0, -1))[2] >= rank for x in (a, b)):
                raise ValueError(f"merge {rank} is out of order; backtracking needs each token to be made once, after its parts")
            self.merges[a, b] = rank
            self.parts[whole] = (a, b, rank)
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.held = 0
        # The decoding table: every token's text and a space, as the library joins them, by offsets.
        texts = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        entries = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.table = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])])

    def edge(self, token: int, side: int) -> Iterator[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was made, each with the rank of the merge that took it in."""
        until = NEVER
        while True:
            yield token, until
            if token not in self.parts:
                return
            until = self.parts[token][2]
            token = self.parts[token][side]

    def fits(self, left: int, right: int) -> bool:
        """Whether no merge crosses the boundary. Of equal ranks, the merge further left comes first."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            known = self.compatible[left, right] = not any(
                (rank := self.merges.get((a, b), NEVER)) < a_until and rank <= b_until and rank < NEVER
                for a, a_until in self.edge(left, 1)
                for b, b_until in self.edge(right, 0)
            )
        return known

    def encode_word(self, word: str) -> list[int]:
        """The tokens of one word, given in byte letters with its end mark."""
        if word in self.ids:
            whole = self.ids[word]
            if whole in self.parts or len(word) == 1 or word[1:] == self.end:
                return [whole]
        starting: list[list[tuple[int, int]]] = [[] for _ in word]
        for last, match in self.automaton.iter(word):
            starting[last + 1 - match[0]].append(match)  # shorter ones first
        tokens: list[int] = []
        places = [0]
        closed = set()
        while places[-1] < len(word):
            choices = starting[places[-1]]
            while choices:
                length, token = choices.pop()
                stop = places[-1] + length
                if stop not in closed and (not tokens or self.fits(tokens[-1], token)):
                    tokens.append(token)
                    places.append(stop)
                    break
            else:
                closed.add(places.pop())
                if not tokens:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                tokens.pop()
        return tokens

    def encode_chunk(self, chunk: str) -> bytes:
        """The packed ids of a text without white space."""
        words = [chunk] if chunk.isascii() and chunk.isalpha() else self.words.findall(chunk)
        if words == [chunk]:
            # Printable ASCII characters stand for themselves.
            letters = chunk if chunk.isascii() and chunk.isprintable() else "".join([self.letters[b] for b in chunk.encode()])
            packed = pack_ids(self.encode_word(letters + self.end))
        else:
            packed = b"".join([self.known.get(w) or self.encode_chunk(w) for w in words])
        self.known[chunk] = packed
        # With some hundred bytes for the entry itself.
        self.held += sys.getsizeof(chunk) + sys.getsizeof(packed) + 100
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.held = 0
        return packed

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        if self.special_text and any(s in text for s in self.special):
            parts = self.special_text.split(text)
            return b"".join(pack_ids([self.special[p]]) if i % 2 else self._encode_plain(p) for i, p in enumerate(parts))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # Lower case letter by letter: a final sigma is written like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        chunks = re.split(f"[{SPACE}]+", text) if PYTHON_ONLY_SPACE.search(text) else text.split()
        known, encode = self.known, self.encode_chunk
        return b"".join([known.get(c) or encode(c) for c in chunks])

    def decode(self, packed: bytes) -> str:
        """The text of the tokens, joined with spaces."""
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        where = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
        return self.table[where].tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def _read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """doc_id and ``token_ids``: each text's ids, packed as little-endian unsigned 32-bit integers."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(_read_vocabulary(vocabulary_path))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))

    def encode(batches):
        own = encoder(vocabulary.value)
        for piece in pieces(batches, "text"):
            packed = pa.array([own.encode(t) for t in piece.column("text").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), packed], ["doc_id", "token_ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary")


def decode_tokens(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """The input of packed ``token_ids`` with the column ``decoded``."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(_read_vocabulary(vocabulary_path))

    def decode(batches):
        own = encoder(vocabulary.value)
        for piece in pieces(batches, "token_ids"):
            texts = pa.array([own.decode(t) for t in piece.column("token_ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document: its number of tokens and digests of the ids and of the text they decode to."""
    decoded = decode_tokens(encode_texts(docs, vocabulary_path), vocabulary_path)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded with the lower-case word vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")), path)
