"""Language of texts, word by word, with a linear-chain conditional random field.

Each word scores every language by its beginnings and endings, its letter
triples and the word itself; learned transitions say how readily a text changes
its language from one word to the next. Forward-backward turns both into a
probability per word and language, so a text may switch languages. A document's
language is the one that holds the largest share of its words.

The field is trained where the job starts, on a sample whose size is a
parameter. Its training sequences join pieces of labelled texts in several
languages, so that it sees switches although labels are per document.
Prediction covers every word of every text.

A text that is null or has no letter is ``und`` with score 0; so is every text
where no labelled text with letters is given. Ties go to the language whose code sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hsledger.llm.batches import pieces
from hsledger.llm.rows import text_or_empty
from hsledger.sources.tables import table_path

UNKNOWN = "und"
# Letters only; number signs such as ½ are none.
WORD = regex.compile(r"\p{L}+")
FEATURES = 1 << 15
SEQUENCE_WORDS = 48
# Words whose scores a process remembers.
REMEMBERED = 400_000
# Text labelled at once: each step of the chain serves all texts of a piece.
PIECE_BYTES = 8_000_000


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def word_features(word: str) -> list[int]:
    """Hashed features: the word, its first and last one to three letters, and its letter triples with both ends marked."""
    marked = f"^{word}$"
    parts = [f"w{word}", *(f"p{word[:n]}" for n in (1, 2, 3)), *(f"s{word[-n:]}" for n in (1, 2, 3)), *(marked[i : i + 3] for i in range(len(marked) - 2))]
    return [crc32(p.encode()) % FEATURES for p in parts]


def feature_table(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All features of the words in a row, and where each word's begin."""
    lists = [word_features(w) for w in words]
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((f for x in lists for f in x), np.int64, sizes.sum()), np.cumsum(sizes) - sizes


def posteriors(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, counting: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    ``scores`` holds the words of all texts one after the other. Returns each
    word's probability per language and, if ``counting``, the expected number of each transition.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    active = np.bincount(step)  # texts that reach each step; the longer ones come first
    starts = np.concatenate([[0], np.cumsum(active)])
    place = starts[step] + np.repeat(rank, lengths)
    local = np.empty_like(scores)
    local[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(scores.dtype)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        now = local[starts[t] : starts[t + 1]]
        if t:
            now = now * (forward[starts[t - 1] : starts[t - 1] + n] @ move)
        forward[starts[t] : starts[t + 1]] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros_like(move)
    for t in range(len(active) - 1, 0, -1):
        n = active[t]
        after = local[starts[t] : starts[t + 1]] * backward[starts[t] : starts[t + 1]]
        before = after @ move.T
        if counting:
            reached = forward[starts[t - 1] : starts[t - 1] + n]
            total = (reached * before).sum(axis=1, keepdims=True)
            expected += move * ((reached / total).T @ after)
        backward[starts[t - 1] : starts[t - 1] + n] = before / before.sum(axis=1, keepdims=True)
    both = forward * backward
    return (both / both.sum(axis=1, keepdims=True))[place], expected


@dataclass
class LanguageField:
    """A trained field: languages, feature weights and transitions."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    known_scores: np.ndarray | None = None

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores of each word per language, computed once per distinct word."""
        if self.known_scores is None or len(self.known) > REMEMBERED:
            self.known.clear()
            self.known_scores = np.empty((0, len(self.languages)), np.float32)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            if len(self.known) > len(self.known_scores):
                grown = np.empty((2 * len(self.known), len(self.languages)), np.float32)
                grown[: len(self.known_scores)] = self.known_scores
                self.known_scores = grown
            flat, starts = feature_table(new)
            self.known_scores[len(self.known) - len(new) : len(self.known)] = np.add.reduceat(self.weights[flat], starts)
        return self.known_scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the probability of every language for every word."""
        words = [words_of(t) for t in texts]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if not lengths.sum() or not self.languages:
            return [np.empty((0, len(self.languages)))] * len(texts)
        filled = lengths > 0
        found, _ = posteriors(self.word_scores([w for x in words for w in x]), lengths[filled], self.transitions)
        return np.split(found, np.cumsum(lengths)[:-1])


def train(texts: list[tuple[str, str]], sequences: int = 3000, rounds: int = 120, seed: int = 0) -> LanguageField:
    """Fit a field to (text, language) pairs by gradient ascent on the likelihood of mixed sequences."""
    pools: dict[str, list[list[str]]] = {}
    for text, language in texts:
        if words := words_of(text):
            pools.setdefault(language, []).append(words)
    languages = sorted(pools)
    if not languages:
        return LanguageField([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    words, truth = [], []
    for _ in range(sequences):
        left = SEQUENCE_WORDS
        while left:
            language = int(rng.integers(len(languages)))
            source = pools[languages[language]][rng.integers(len(pools[languages[language]]))]
            start = int(rng.integers(len(source)))
            part = source[start : start + min(left, int(rng.integers(4, SEQUENCE_WORDS)))]
            words += part
            truth += [language] * len(part)
            left -= len(part)
    types = {w: i for i, w in enumerate(dict.fromkeys(words))}
    flat, starts = feature_table(list(types))
    of_type = np.repeat(np.arange(len(types)), np.diff(np.append(starts, len(flat))))
    index = np.fromiter(map(types.__getitem__, words), np.int64, len(words)).reshape(sequences, -1)
    truth = np.array(truth).reshape(sequences, -1)
    n = len(languages)
    parameters = [np.zeros((FEATURES, n)), np.zeros((n, n))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in parameters]
    batch = min(sequences, 500)
    for step in range(1, rounds + 1):
        rows = rng.choice(sequences, batch, replace=False)
        seen, right = index[rows].ravel(), truth[rows]
        scores = np.add.reduceat(parameters[0][flat], starts)[seen]
        found, moves = posteriors(scores, np.full(batch, SEQUENCE_WORDS), parameters[1], counting=True)
        error = np.eye(n)[right.ravel()] - found
        by_type = np.stack([np.bincount(seen, error[:, j], len(types)) for j in range(n)], axis=1)
        made = np.zeros((n, n))
        np.add.at(made, (right[:, :-1].ravel(), right[:, 1:].ravel()), 1)
        by_feature = np.stack([np.bincount(flat, by_type[of_type, j], FEATURES) for j in range(n)], axis=1)
        gradients = [by_feature / batch - 1e-4 * parameters[0], (made - moves) / batch - 1e-4 * parameters[1]]
        for p, g, (mean, square) in zip(parameters, gradients, moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LanguageField(languages, parameters[0].astype(np.float32), parameters[1])


def sample_labelled(docs: DataFrame, text: str, language: str, per_language: int, chars: int) -> list[tuple[str, str]]:
    """About ``per_language`` different texts of each language, chosen by their hash, with at most ``chars`` characters of each."""
    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text IS NOT NULL AND language IS NOT NULL")
    counts = rows.select("language", F.xxhash64("text")).distinct().groupBy("language").count().collect()
    chance = F.lit(0.0)
    for row in counts:
        chance = F.when(F.col("language") == row["language"], min(1.0, per_language / row["count"])).otherwise(chance)
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < chance * 1_000_000)
    return [tuple(r) for r in picked.distinct().select(F.substring("text", 1, chars), "language").collect()]


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    doc_id: str = "doc_id",
    per_language: int = 400,
    sample_chars: int = 3000,
) -> DataFrame:
    """Per document: doc_id, lang_pred, score (the share of words in that language) and shares (a map of all languages).

    The field learns from ``labelled``: ``per_language`` texts of each language, of each at most ``sample_chars`` characters.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(sorted(sample_labelled(labelled, text, language, per_language, sample_chars))))
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))

    def predict(batches):
        own = model.value
        for piece in pieces(batches, "text", PIECE_BYTES):
            shares = [w.mean(axis=0) if w.size else None for w in own.label(piece.column("text").to_pylist())]
            best = [UNKNOWN if s is None else own.languages[int(s.argmax())] for s in shares]
            score = [0.0 if s is None else min(1.0, float(s.max())) for s in shares]
            maps = pa.array([[] if s is None else list(zip(own.languages, s.tolist())) for s in shares], pa.map_(pa.string(), pa.float64()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(best), pa.array(score), maps], ["doc_id", "lang_pred", "score", "shares"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, shares map<string, double>")


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents; the rest is held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify_languages(docs, docs.where(~F.coalesce(held_out, F.lit(False))))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
