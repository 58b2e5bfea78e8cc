"""Importance resampling, packing and source divergence against plain models, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hsledger.llm import divergence, importance, packing

DOCS = "doc_id long, text string, lang string, source string, weight string, n long, part string"


def invented(rng, words, syllables="ba ce di fo gu ha je ki lo mu na pe ri so tu".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 2))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts, with nulls, empty and long texts, repeated rows, and columns named like the operators' own."""
    rng = random.Random(5)
    texts = [None, "", " \n", "12 3", "ÄB äb Äb É", "x" * 5000, "Word " * 3000] + [invented(rng, rng.randint(1, 80)).title() for _ in range(150)]
    rows = [(i, t, rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", None]), "clash", i, "x") for i, t in enumerate(texts)]
    rows += [(500 + i, rows[20][1], "en", "a", None, None, None) for i in range(60)] + [(900, "9 !", "xx", "a", None, None, None), (901, None, "xx", "b", None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_resampling(rows, target, longest, percent, least_words, buckets=10_000, seed=2024):
    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([r.text for r in rows], target))
    big_s, big_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets))))
    scored = []
    for r in rows:
        n_words, found = runs(r.text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{r.doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((r.doc_id, n_words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((-x[4], x[0]) for x in scored if x[1] >= least_words)
    rank = {i: n for n, (_, i) in enumerate(able[: percent * len(able) // 100], 1)}
    return {(*x, rank.get(x[0])) for x in scored}


@pytest.mark.parametrize("longest, percent, least_words", [(1, 10, 20), (3, 50, 2), (1, 100, 0)])
def test_resampling_matches_a_plain_model(spark, docs, longest, percent, least_words):
    target = [invented(random.Random(9), 50, ["ba", "ce"]), None, "Äb"]
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, least_words, longest=longest)
    assert {tuple(r) for r in found.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()} == plain_resampling(docs.collect(), target, longest, percent, least_words)
    assert found.count() == docs.count()


def test_ties_and_repeated_rows_are_drawn_exactly(spark):
    rows = [(i, 5) for i in (9, 3, 7, 1, 8)] + [(4, 6), (None, 5), (2, 4), (3, 5)]
    scored = spark.createDataFrame(rows, "doc_id long, score long")
    for wanted in range(len(rows) + 1):
        drawn = sorted((r.rank, r.doc_id) for r in importance.draw_highest(scored, wanted, F.lit(True)).collect() if r.rank)
        assert drawn == list(enumerate([4, 1, 3, 3, 7, 8, 9, None, 2], 1))[:wanted]


def test_resampling_without_documents_or_targets(docs):
    target = docs.select("text")
    assert importance.resample(docs.limit(0), target).count() == 0
    assert importance.resample(docs, target.limit(0)).where("rank > 0").count() == 10 * importance.resample(docs, target).where("n_words >= 20").count() // 100


@pytest.mark.parametrize("longest", [64, 4096])
def test_sequences_rebuild_every_document_without_padding(docs, longest):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, longest=longest).collect()
    rebuilt = defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length <= longest and r.length & (r.length - 1) == 0 and r.checksum == zlib.crc32(r.token_ids)
        rebuilt[r.doc_id].append((r.start, ids, r.doc_tokens))
    assert len({r.sequence_id for r in found}) == len(found)
    by_id = [r.length for r in sorted(found, key=lambda r: r.sequence_id)]
    assert by_id == sorted(by_id)
    for r in docs.collect():
        ids = [*library.encode(r.text or "", add_special_tokens=False).ids, 2]
        so_far = []
        for start, part, total in sorted(rebuilt[r.doc_id]):
            assert start == len(so_far) and total == len(ids)
            so_far += part
        assert so_far == ids
        assert len(rebuilt[r.doc_id]) == len(ids) // longest + (len(ids) % longest).bit_count()


def test_packing_of_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None), (1, None)], "doc_id long, text string")
    found = packing.pack_documents(rows, path)
    assert sorted(r.length for r in found.collect()) == [1, 1, 1, 1, 2, 2]
    assert len({r.sequence_id for r in found.collect()}) == 6
    assert packing.pack_documents(rows.limit(0), path).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(rows, path, longest=100)


def plain_divergence(rows, least_docs, k):
    texts = [(r.lang or "", r.source or "", Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(r.text)))) for r in rows]
    out = set()
    for lang in {x[0] for x in texts}:
        seen = Counter(t for of, _, found in texts if of == lang for t in found)
        kept = [t for t, n in seen.items() if n >= least_docs]
        groups = {s: Counter() for of, s, _ in texts if of == lang}
        for of, s, found in texts:
            if of == lang:
                groups[s].update({t: found[t] for t in found if seen[t] >= least_docs})
        whole = sum(groups.values(), Counter())
        share = lambda counts, t: 1 + 10**9 * (counts[t] + 1) // (counts.total() + len(kept))
        apart = lambda p, q: (p - q) * (p - q) // q
        for s, counts in groups.items():
            pairs = [(-sum(apart(share(counts, t), share(other, t)) for t in kept), name) for name, other in groups.items() if name != s]
            terms = [(-apart(share(counts, t), share(whole, t)), t) for t in kept if counts[t] and share(counts, t) > share(whole, t)]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:k])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("k", [4, 200])
def test_source_divergence_matches_a_plain_model(docs, k):
    found = divergence.source_divergence(docs, k=k)
    expected = plain_divergence(docs.collect(), 3, k)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert {r.value for r in found.where("lang = 'xx'").collect()} == {0}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_skyband_keeps_what_fewer_than_k_rows_beat():
    rng = np.random.default_rng(3)
    more, less, name = rng.integers(0, 9, 900), rng.integers(0, 9, 900), rng.permutation(900)
    beaten = [sum((more >= more[i]) & (less <= less[i]) & (name <= name[i])) - 1 for i in range(900)]
    for k in (1, 5, 40):
        assert divergence.in_skyband(more, less, name, k).tolist() == [b < k for b in beaten]


def test_huge_texts_and_counts_are_split_exactly(monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK_BYTES", 7)
    parts = list(divergence.text_terms("Ab cd1ab éÉ longerthanachunk ab x".encode()))
    assert b" ".join(t for part in parts for t in part).decode() == "ab cd ab éÉ longerthanachunk ab x" and len(parts) > 2
    count, total = 9 * 10**14, 9 * 10**15
    assert divergence.billionths(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * (count + 1) // total]
