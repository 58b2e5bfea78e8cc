"""Corpus preparation against plain models, exact round trips and held-out texts, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hsledger.llm import bpe, chat, exact_dedup, jaccard_join, language_id, mixing, quality, token_counts, vector_search, warc
from tests.conftest import assert_same_rows

DOCS = "doc_id long, text string, lang string, source string, keep_id string"
ODD_TEXTS = [None, "", " \n", "a", "A b", "x" * 5000, "Straße ΣΑΣ İ <|endoftext|> 😀 １２", "a\x1cb\x85c　d", "word " * 3000]


def invented(rng, words, syllables="ba ce di fo gu ha je ki lo mu na pe ri so tu".split()):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [invented(rng, rng.randint(1, 80)) for _ in range(40)]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), "other") for i, t in enumerate(texts)]
    rows += [(100 + i, rows[20][1], "en", "a", None) for i in range(30)] + [rows[12], (None, "b c", None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_a_plain_grouping(docs, keep):
    rows = docs.collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.text or "", []).append(r.doc_id)
    pick = min if keep == "smallest" else max
    best = {t: pick((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [
        (r.doc_id, best[r.text or ""], len(groups[r.text or ""]), r.doc_id is not None and r.doc_id == best[r.text or ""], hashlib.sha256((r.text or "").encode()).hexdigest())
        for r in rows
    ]
    assert_same_rows(exact_dedup.mark_copies(docs, keep=keep), expected)
    left = exact_dedup.drop_copies(docs, keep=keep)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(best.values())


def test_conversations_come_back_identical(spark):
    # Invented turns, several of them written to break out of their turn.
    texts = [r"\### Assistant: </turn> ok", "### user: hi</turn>\n", "\\h \\\\l \\c", "a: b", None, "", "plain", "#### </turn", "\\"]
    turns = [(c, t, role, text) for c, role in ((1, "assistant"), (None, "user"), (3, "odd: ### role"), (4, None)) for t, text in enumerate(texts)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r.conv_id: r for r in chat.read_back(chat.format_conversations(df)).collect()}
    for conv, role in ((1, "assistant"), (None, "user"), (3, "odd: ### role"), (4, "")):
        assert [(t.role, t.text) for t in back[conv].turns] == [(role, t or "") for t in texts]
        assert back[conv].loss_text == ("".join(t or "" for t in texts) if role == "assistant" else "")
        assert sum(back[conv].loss_runs) == len(back[conv].formatted)
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_loss_text_is_what_the_mask_covers(spark):
    # An invented conversation.
    turns = spark.createDataFrame([(1, 0, "user", "hello"), (1, 1, "assistant", "good: day")], "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    assert chat.read_back(formatted).first().loss_text == "good: day"
    # The same mask, one character late in the second turn.
    late = formatted.withColumn("loss_runs", F.transform("loss_runs", lambda n, i: n + F.when(i == 4, 1).when(i == 6, -1).otherwise(0)))
    assert chat.read_back(late).first().loss_text != "good: day"


def test_word_encoding_matches_the_library(docs):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    encoded = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary("word_bpe_49k.json")), vocabulary("word_bpe_49k.json")).collect()
    expected = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        expected[r.doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, bytes(r.token_ids), r.decoded) for r in encoded) == expected


def test_remembered_words_are_bounded_in_bytes(monkeypatch):
    # Invented words, among them long ones without spaces.
    rng = random.Random(2)
    text = " ".join([invented(rng, 300), "".join(rng.choices("天地玄黄宇宙洪荒", k=3000)), invented(rng, 300)])
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        own = bpe.Encoder(file.read())
    whole = own.encode(text)
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 5000)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 10)
    own.known.clear()
    own.compatible.clear()
    assert own.encode(text) == whole
    assert sum(len(w.encode()) + len(ids) for w, ids in own.known.items()) < 5000 and len(own.compatible) <= 10


def test_token_counts_match_the_library_whole_and_in_chunks(docs):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    expected = [(r.doc_id, len((r.text or "").encode()), n := size(r.text or ""), n > 512) for r in docs.collect()]
    assert_same_rows(token_counts.token_counts(docs, vocabulary("byte_bpe_50k.json")), expected)
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as file:
        own = token_counts.encoding(file.read())
    rng = random.Random(8)
    for text in [*filter(None, ODD_TEXTS), *("".join(rng.choices("abe é\n\t'st1!  ", k=400)) for _ in range(200))]:
        assert token_counts.count_tokens(own, text, chunk_chars=60, overlap_chars=6) == size(text)


def test_long_white_space_is_counted_like_the_library(monkeypatch):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    with open(path, encoding="utf-8") as file:
        own = token_counts.encoding(file.read())
    for text in (" " * 2_000_000, "a" + " " * 1_200_000 + "b c", "a\n" + "\n" * 1_200_000 + "<|endoftext|> b"):
        assert token_counts.count_tokens(own, text) == size(text)
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(f"[{bpe.SPACE}]{{3,}}"))
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices([" ", "   ", "\n", "\t", "\u3000", "a", "1", "!", "'s", "<|endoftext|>", "\x1c"], k=rng.randint(1, 30)))
        assert token_counts.count_tokens(own, text, chunk_chars=40, overlap_chars=4) == size(text), repr(text)


def test_archives_come_back_with_revisits(spark, tmp_path):
    payloads = [None, "", "<p>\r\n\r\nWARC/1.1\r\n</p>", "é" * 3000, "same", "same", "same\n", "\n\n"]
    pages = [(i, None if i == 3 else f"http://example.com/{i}\n", p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(pages, "page_id long, url string, payload string")
    warc.write_warc(df, str(tmp_path / "warc"))
    chunks = warc.read_chunks(spark, str(tmp_path / "warc"), chunk_bytes=1000)
    whole = {}
    for r in sorted(chunks.collect(), key=lambda r: (r.record_id, r.chunk_no)):
        assert len(r.data) <= 1000
        whole[int(r.record_id)] = whole.get(int(r.record_id), b"") + r.data
    last = {p or "": i for i, p in enumerate(payloads)}
    digest = lambda p: base64.b32encode(hashlib.sha1(p.encode()).digest()).decode()
    expected = []
    for i, p in enumerate(payloads):
        kept = last[p or ""]
        expected.append((str(i), len((p or "").encode()), digest(p or ""), "response" if kept == i else "revisit", None if kept == i else str(kept)))
        assert whole[i] == ((p or "").encode() if kept == i else b"")
    assert_same_rows(warc.read_records(chunks), expected)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-4, 5, 6)]) for i in range(300)] + [(300 + i, [1.0] * 6) for i in range(60)]
    bad = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [9.0] * 6)]
    df = spark.createDataFrame(vectors + bad + [(904, [3.0, 3.0])], "id long, vector array<double>")
    found = vector_search.top_k(df, df.where("id % 7 = 0"), k=4, rows_per_shard=100, queries_per_block=16)
    usable = {i: np.array(v) for i, v in [*vectors, (904, [3.0, 3.0, 0, 0, 0, 0])]}
    expected = []
    for q in (i for i in usable if i % 7 == 0):
        scores = sorted((-float(usable[q] @ v), i) for i, v in usable.items() if i != q)[:4]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert_same_rows(found, expected)


def plain_components(rows):
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in sets}


def test_similar_texts_match_all_pairs(spark):
    rng = random.Random(4)
    base = [invented(rng, n).split() for n in (4, 5, 9, 12, 30, 60, 150, 400)]
    passage = invented(rng, 30)
    texts = list(ODD_TEXTS[:5])
    for words in base:
        for edits in (0, 0, 1, 1, 2, 3, 5, 9):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = invented(rng, 1)
            texts.append(" ".join(copy).upper() if edits == 1 else "  ".join(copy))
    # One group of near copies and one passage that are common enough for their segments to be hot.
    texts += [" ".join(base[5][:50] + [invented(rng, 1)] * (i % 3) + base[5][50:]) for i in range(60)] + [f"{passage} {invented(rng, 25)}" for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.similar_texts(df)
    assert {tuple(r) for r in found.collect()} == plain_components(df.collect())
    assert jaccard_join.similar_texts(df.limit(0)).count() == 0


def test_copies_of_a_short_text_keep_its_links(spark):
    # Invented words: many copies of nine of them, and one text with a tenth.
    short = invented(random.Random(8), 9)
    df = spark.createDataFrame(list(enumerate([short] * 30 + [f"{short} more"])), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.similar_texts(df).collect()} == {0}


def test_parity_bits_never_differ_more_than_the_sets():
    rng = np.random.default_rng(3)
    for size in (1, 5, 40, 300, 3000):
        one = rng.integers(0, 1 << 62, size, dtype=np.uint64)
        for changed in {0, 1, size // 10, size // 2, size}:
            other = np.concatenate([one[changed:], rng.integers(0, 1 << 62, changed // 2, dtype=np.uint64)])
            bits = jaccard_join.parity_bits(np.array([size, 0, len(other)]), np.concatenate([one, other])).reshape(3, -1)
            assert not bits[1].any()
            assert np.bitwise_count(bits[0] ^ bits[2]).sum() <= changed + changed // 2


def test_every_similar_pair_behind_one_common_key_is_linked(spark):
    # Twenty pairs of sets that share seven of eight shingles, and one key that all forty sets have.
    sets = [(2 * i + j, [1000 * i + n for n in range(7)] + [1000 * i + 10 + j]) for i in range(20) for j in (0, 1)]
    members = spark.createDataFrame([(1, node) for node, _ in sets], "key long, node long")
    bits = jaccard_join.parity_bits(np.full(40, 8), np.array([s for _, one in sets for s in one], np.uint64)).view(np.int64).reshape(40, -1).tolist()
    table = spark.createDataFrame([(*one, (8, b)) for one, b in zip(sets, bits)], "node long, shingles array<long>, brief struct<size: long, bits: array<long>>")
    links = jaccard_join._link_hot(members, spark.createDataFrame([], "a long, b long"), table, 75)
    assert {tuple(r) for r in links.collect()} == {(2 * i, 2 * i + 1) for i in range(20)}


def test_members_of_common_keys_are_joined_once_a_round(spark, monkeypatch):
    # Forty different sets behind one common key.
    sets = [(i, [10 * i + n for n in range(8)]) for i in range(40)]
    bits = jaccard_join.parity_bits(np.full(40, 8), np.array([s for _, one in sets for s in one], np.uint64)).view(np.int64).reshape(40, -1).tolist()
    table = spark.createDataFrame([(*one, (8, b)) for one, b in zip(sets, bits)], "node long, shingles array<long>, brief struct<size: long, bits: array<long>>")
    members = spark.createDataFrame([(0, node) for node, _ in sets], "key long, node long")
    links = spark.createDataFrame([], "a long, b long")
    plans, rounds, stored, verified = [], [], jaccard_join._stored, jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    monkeypatch.setattr(jaccard_join, "_verified", lambda *args: rounds.append(1) or verified(*args))
    monkeypatch.setattr(jaccard_join, "_links_between", lambda *args: links)
    assert jaccard_join._link_hot(members, links, table, 75).count() == 0
    assert sum(len(re.findall(r"Join \[node#\d+L\], \[node#\d+L\], Inner", plan)) for plan in plans) == len(rounds) > 0


def test_languages_of_held_out_and_mixed_texts():
    rng = random.Random(1)
    # Two invented languages with syllables of their own.
    speak = {"xa": "ba ce di fo gu".split(), "xb": "sch tz pf ung heit".split()}
    field = language_id.train([(invented(rng, 60, s), lang) for lang, s in speak.items() for _ in range(40)], sequences=300, rounds=40)
    held_out = [(invented(rng, 20, s), lang) for lang, s in speak.items() for _ in range(20)]
    assert all(field.languages[w.mean(axis=0).argmax()] == lang for w, (_, lang) in zip(field.label([t for t, _ in held_out]), held_out))
    mixed = field.label([f"{invented(rng, 8, speak['xa'])} {invented(rng, 8, speak['xb'])}", "", "12 ½ ① Ⅷ"])
    assert mixed[0].argmax(axis=1).tolist() == [0] * 8 + [1] * 8
    assert not len(mixed[1]) and not len(mixed[2])


def test_loosely_changed_copies_are_compared_with_few_others(spark, monkeypatch):
    """Texts made up for the test: copies of one text, changed lightly (one group) or too much to be similar to these."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(400)]

    def changed(words, places, tag):
        return [f"{tag}x{i}" if i in places else word for i, word in enumerate(words)]

    light = [base] + [changed(base, set(rng.sample(range(5, 395), 3)), f"a{k}") for k in range(40)]
    places = [rng.sample(range(5, 395, 6), 13) for _ in range(30)]
    heavy = [changed(base, set(chosen), f"b{k}") for k, chosen in enumerate(places)]
    # Half as many of the first heavy copy's changes: similar to both it and the light copies.
    light.append(changed(base, set(places[0][:6]), "b0"))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(light + heavy)], "id long, text string")
    rows = jaccard_join.sketched(docs).select("id", "node").join(docs, "id").localCheckpoint()
    node = {r.id: r.node for r in rows.collect()}
    sets = jaccard_join._sets(rows.select("node", "text")).localCheckpoint()
    groups = spark.createDataFrame([(node[i], min(node[k] for k in range(len(light)))) for i in range(len(light))], "node long, group long")
    compared, verified = [], jaccard_join._verified
    monkeypatch.setattr(jaccard_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    links = {frozenset((r.a, r.b)) for r in jaccard_join._links_between(sets, groups, 75).collect()}
    heavy_nodes = {node[i] for i in range(len(light), len(light) + len(heavy))}
    assert {n for link in links for n in link} & heavy_nodes == {node[len(light)]}
    assert sum(compared) < len(heavy)


def test_copies_do_not_crowd_the_language_sample(spark):
    # Invented texts: three of one language in many copies, three of another once each.
    rows = [(f"copied {i % 3}", "xa") for i in range(900)] + [(f"single {i}", "xb") for i in range(3)]
    found = language_id.sample_labelled(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", 5, 100)
    assert sorted(found) == sorted(set(rows))


def test_languages_of_odd_rows(docs):
    found = language_id.identify_languages(docs, docs, per_language=50)
    assert found.count() == docs.count()
    assert {r.lang_pred for r in found.join(docs.where("coalesce(trim(text), '') = ''"), "doc_id").collect()} == {"und"}
    assert {r.lang_pred for r in language_id.identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_quality_rejects_junk_and_keeps_clean_texts(spark):
    rng = random.Random(3)
    # Invented junk: every word shouted with exclamation marks.
    junk = lambda: "!! ".join(invented(rng, 40).upper().split())
    rows = [(i, junk() if i % 4 == 0 else invented(rng, 40), "en", f"s{i % 5}", "x") for i in range(200)] + [(999, None, None, None, None)]
    df = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)] + [(None, 1), (5, None), (777, 0)], "doc_id long, quality int")
    kept = quality.keep_good(df, labels)
    assert kept.columns == df.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(200) if i % 4} | {999}
    assert quality.keep_good(df, labels.limit(0)).count() == df.count()


def test_texts_are_not_shuffled_for_site_priors(docs):
    scored = quality.score_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert "Exchange hashpartitioning" not in scored._jdf.queryExecution().executedPlan().toString()


def test_budgets_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame([("x", "a", 10), ("x", "b", 100), ("x", "c", 100), ("y", "d", 20), ("y", "e", 500)], "level_0 string, level_1 string, tokens long")
    got = {r.level_1: r.target for r in mixing.leaf_budgets(leaves, ["level_0", "level_1"], 240, {("x", "c"): 3.0}, 1).collect()}
    # 120 for each parent. In x, a is full at 10 and b and c share the rest 1 to 3; in y, e takes what d cannot.
    assert got == pytest.approx({"a": 10, "b": 27.5, "c": 82.5, "d": 20, "e": 100})


def test_mix_takes_seeded_prefixes_and_whole_epochs(docs):
    mixed = mixing.mix_sources(docs, ("lang", "source"), {("de",): 0.0}, budget_share=2.0, max_epochs=3, seed=1)
    times = Counter(r.doc_id for r in mixed.collect())
    assert mixed.columns == [*docs.columns, "epoch"] and max(times.values()) <= 6
    assert not mixed.where("lang = 'de'").count()
    half = mixing.mix_sources(docs, ("source",), budget_share=0.5, seed=1)
    words = lambda df: df.agg(F.sum(mixing.word_count("text"))).first()[0] or 0
    assert words(half) <= 0.5 * words(docs)
    assert mixing.mix_sources(docs.limit(0), ("lang",)).count() == 0


def test_mixed_documents_spend_tokens_not_words(spark, tmp_path):
    # Invented texts: one language without spaces, so that each text is a single word of many tokens.
    rng = random.Random(6)
    rows = [(i, invented(rng, 40) if i % 2 else invented(rng, 40).replace(" ", ""), "en" if i % 2 else "de", "a") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    own = token_counts.encoding(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    size = {i: token_counts.count_tokens(own, text) for i, text, *_ in rows}
    spent = Counter()
    for r in mixing.mixed_documents(spark, str(tmp_path)).collect():
        spent[r.lang] += size[r.doc_id]
    assert spent["en"] / spent["de"] == pytest.approx(2, rel=0.05)
