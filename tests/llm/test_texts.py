"""Corpus jobs over small documents made up for these tests, against plain-Python answers."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchside.llm import exact_dedup, jaccard_join, lm_scoring, packing, pseudonyms, sharding, tokens, toxicity

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = "the of and stone river cloud ember quartz willow harbor lantern meadow copper violet thunder".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", ","]) for _ in range(words))


def near(text: str, edits: int) -> str:
    words = text.split(" ")
    for k in range(edits):
        words[(k * 37 + 11) % len(words)] = f"edit{k}"
    return " ".join(words)


BASE = prose(1, 300)
TEXTS = [
    None, "", "  \t\n ", "word", "word", "two words", "Two\twords ", BASE, BASE.replace(" ", " \n", 5), near(BASE, 1),
    near(BASE, 2), near(BASE, 40), BASE.upper(), prose(2, 6000), prose(3, 40), prose(3, 40), "x" * 4000,
    "it's <|endoftext|> déjà  vu 今日は　 'll" * 30,
]  # one long text, ties, and odd white space
DOCS = list(enumerate(TEXTS))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names the jobs use themselves."""
    rows = [(i, t, "a", i % 2, 0.5) for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, shard int, score double").repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.filter("doc_id < 0")


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_exact_duplicates_equal_sql(docs, none):
    db = duckdb.connect()
    db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    db.executemany("INSERT INTO documents VALUES (?, ?)", DOCS)
    want = db.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == sorted(r[:4] for r in want)
    kept = exact_dedup.without_exact_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in want if r[3])
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_digests_come_with_every_row_once(spark, tmp_path):
    rows = [(1, "a b"), (1, "a b"), (None, "a  b"), (None, "c"), (2, "longer")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_dedup.document_duplicates(spark, str(tmp_path)).collect()
    want = [(i, hashlib.sha256(t.replace("  ", " ").encode()).hexdigest()) for i, t in rows]
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter(want)


def test_shards_hold_every_row_once(docs, none):
    rows = sharding.shuffled_shards(docs.unionByName(docs), 5, bucket_bytes=20_000).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(DOCS + DOCS)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == [0, 1, 2, 3, 4]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffled_shards(none, 5).count() == 0


def test_tokens_equal_the_tokenizers_library(docs, none):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(VOCABULARY).encode
    ids = {i: encode(t or "", add_special_tokens=False).ids for i, t in DOCS}
    encoder = tokens.load_encoder(VOCABULARY)
    encoder.chunk_bytes = 64  # many joins to repair
    for r in tokens.token_digests(docs, encoder).collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(np.array(ids[r.doc_id], "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
    assert tokens.token_digests(none, encoder).count() == 0
    pieces = defaultdict(list)
    for r in packing.token_pieces(docs, encoder, 100, keep_ids=True).orderBy("piece").collect():
        assert r.start == len(pieces[r.doc_id]) and r.length == len(r.ids)
        assert r.length == 100 or r.piece == 0
        pieces[r.doc_id] += r.ids
    assert pieces == {i: [*x, 0] for i, x in ids.items()}


def test_packed_sequences_are_full_and_gapless(spark):
    rng = random.Random(4)
    lengths = [(i, 0, min(512, 1 + int(rng.expovariate(1 / 170)))) for i in range(3000)]
    pieces = spark.createDataFrame(lengths, "doc_id long, piece int, length long")
    found = defaultdict(list)
    for r in packing.packed(pieces, 512, ["doc_id", "piece"]).collect():
        found[r.sequence_id].append((r.offset, r.length))
    for places in found.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 512
    assert sum(map(len, found.values())) == 3000
    assert len(found) <= 1.02 * sum(x[2] for x in lengths) / 512 + 2
    assert packing.packed(pieces.limit(0), 512, ["doc_id", "piece"]).count() == 0


def test_personal_data_keeps_its_format(spark, docs):
    # All of this is made up for the test; the card number is a public test number.
    text = "4539 1488 0343 6467, 4539148803436467 not 4539148803436468; a.b1@mail.example.com 10.0.0.255 999.1.1.1 1984-02-29 1984-02-30 667-12-3456 000-12-3456 +1 (017) 555-7713 token = 'f3ef4d6b2755a36d7d9c25bd'"
    rows = spark.createDataFrame([(1, text), (2, "see 4539148803436467"), (3, None), (4, "")], "doc_id long, text string")
    one, two, three, four = pseudonyms.pseudonymised(rows, "key", kinds_col="kinds").orderBy("doc_id").collect()
    assert one.kinds == ["card", "card", "mail", "address", "date", "social", "phone", "secret"]
    shape = lambda s: re.sub("[a-z]", "a", re.sub(r"\d", "9", re.sub(r"\d+\.\d+\.\d+\.\d+", "ip", s)))
    assert shape(one.text) == shape(text)
    for kept in ("4539148803436468", "999.1.1.1", "1984-02-30", "000-12-3456"):
        assert kept in one.text
    card = two.text.removeprefix("see ")
    assert card != "4539148803436467" and card in one.text
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(card))) % 10 == 0
    assert (three.text, four.text) == (None, "")
    same = pseudonyms.pseudonymised(docs, "key")
    assert same.columns == docs.columns and same.exceptAll(docs).count() == 0


def test_personal_data_is_found_in_each_listed_form(spark):
    # All of this is made up for the test; the card number is a public test number.
    values = {
        "TOKEN = \"9233A8EC51B07D4F9233A8EC\"": "secret", "Api_Key: aZ3_kd8-Qm5xPw7eRt": "secret", "378282246310005": "card",
        "3782 822463 10005": "card", "(743) 555-3824": "phone", "743-555-3824": "phone", "+44 20 7946 0958": "phone",
        "+45 12 34 56 78": "phone", "378282246310006": None, "+12 345 67": None,
    }
    rows = spark.createDataFrame([(i, f"see {v}, and") for i, v in enumerate(values)], "doc_id long, text string")
    found = pseudonyms.pseudonymised(rows, "key", kinds_col="kinds").orderBy("doc_id").collect()
    assert [r.kinds for r in found] == [[k] if k else [] for k in values.values()]
    for r, (value, kind) in zip(found, values.items(), strict=True):
        assert (r.text != f"see {value}, and") == bool(kind) and re.sub(r"\d", "9", r.text)[-5:] == ", and"
    digits = [re.sub(r"\D", "", r.text) for r in found]
    assert digits[2] == digits[3] and digits[4] == digits[5]
    assert sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits[2]))) % 10 == 0
    assert re.search('"[0-9A-F]{24}"', found[0].text)


def test_permutation_reaches_every_pair_once(spark):
    pairs = spark.range(21).select(F.floor(F.col("id") / 7).alias("a"), (F.col("id") % 7).alias("b"))
    images = pairs.select(pseudonyms.permuted_pair("key", "kind", F.col("a"), F.col("b"), 3, 7).alias("p")).select("p.*")
    assert images.distinct().count() == 21 and images.filter("a < 0 OR a > 2 OR b < 0 OR b > 6").count() == 0


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_equal_brute_force(docs, none, n, percent):
    sets = {}
    for i, t in DOCS:
        w = words_of(t)
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    first = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    first[a] = first[b] = min(first[a], first[b])
    found = jaccard_join.similar_texts(docs, words=n, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), first[i]) for i, s in sets.items()}
    assert len(found) == len(DOCS) and jaccard_join.similar_texts(none).count() == 0


def test_texts_link_across_batches_through_one_of_many_that_share_an_ngram(spark):
    # Only the bare passage is nine tenths like the others, which have ten n-grams of their own each.
    passage = " ".join(f"w{k}" for k in range(102))
    texts = [passage + "".join(f" own{i}x{k}" for k in range(10)) for i in range(400)]
    texts[250] = passage
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        found = jaccard_join.similar_texts(rows, words=3, percent=90).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == 400 and {r.component_id for r in found} == {0}


def test_scores_of_single_words_and_of_the_model(spark, docs):
    held = {i for i, _ in DOCS if i % 4 == 3}
    trained = Counter(w for i, t in DOCS if i not in held for w in [*words_of(t), None])
    total, known = sum(trained.values()), len(trained)
    rows = lm_scoring.scored_texts(docs, F.col("doc_id") % 4 == 3).collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        own = [*words_of(TEXTS[r.doc_id]), None]
        base = sum(np.log10((trained[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in trained for w in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        assert r.score < 0


def backoff_table(pairs: np.ndarray, single: np.ndarray, spread: np.ndarray | bool = False) -> np.ndarray:
    """Log10 probabilities of each word after each word, from pair counts and the words' own probabilities."""
    limit = lm_scoring.LARGEST_DISCOUNTED
    counts_of_counts = np.bincount(np.minimum(pairs[pairs > 0], limit + 2).astype(np.int64), minlength=limit + 3)
    factors = np.append(lm_scoring.good_turing(counts_of_counts), 1.0)
    totals = pairs.sum(1, keepdims=True)
    seen = pairs > 0
    totals = totals + ((totals[:, 0] > 0) & (spread | ~(seen & (pairs <= limit)).any(1)))[:, None]
    given = factors[np.minimum(pairs, limit + 1).astype(np.int64)] * pairs / np.maximum(totals, 1)
    # A row whose words were all seen has nothing to back off to: its discounts are returned.
    unseen = np.where(seen, 0, single).sum(1, keepdims=True)
    whole = (unseen <= 0) & (totals > 0)
    given = np.where(whole, pairs / np.maximum(totals, 1), given)
    weight = (1 - given.sum(1, keepdims=True)) / np.where(unseen > 0, unseen, 1)
    with np.errstate(divide="ignore"):
        return np.log10(np.where(seen, given, weight * single))


def test_backoff_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    pairs = rng.poisson(0.7, (30, 30)) * rng.integers(0, 3, (30, 30))
    pairs[3] = 0
    pairs[4] = 1
    single = rng.random(30)
    table = backoff_table(pairs.astype(float), single / single.sum())
    assert np.allclose((10**table).sum(1), 1)


@pytest.mark.parametrize("common", [5, 1000])
def test_scores_equal_a_table_of_all_word_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON_WORDS", common)
    monkeypatch.setattr(lm_scoring, "GROUP_BYTES", 20_000)
    texts = [*TEXTS, *(prose(seed, 50) + f" once{seed} always follows" for seed in range(20, 60))]
    tokens_of = [[*words_of(t), None] for t in texts]
    trained = Counter(w for i, x in enumerate(tokens_of) if i % 4 != 3 for w in x)
    place = {w: k for k, w in enumerate(trained)}
    total, size = sum(trained.values()), len(trained) + 1  # the last stands for all words never seen
    pairs = np.zeros((size, size))
    for i, x in enumerate(tokens_of):
        if i % 4 != 3:
            np.add.at(pairs, ([place[w] for w in [None, *x[:-1]]], [place[w] for w in x]), 1)
    counts = np.array([*trained.values(), 0])
    unseen = (counts == 1).sum() / total
    single = np.append((1 - unseen) * counts[:-1] / total, unseen)
    top = np.sort(counts)[::-1][:common][-1]
    table = backoff_table(pairs, single, counts >= max(0.02 * total, top))
    assert np.allclose((10**table).sum(1), 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = lm_scoring.scored_texts(docs, F.col("doc_id") % 4 == 3, min_share=0.02).collect()
    assert len(found) == len(texts)
    for r in found:
        own = [place.get(w, size - 1) for w in tokens_of[r.doc_id]]
        assert r.score == pytest.approx(table[[place[None], *own[:-1]], own].sum(), rel=1e-9)


def test_toxicity_sees_through_disguise(spark):
    # The "toxic" words are harmless stand-ins, made up for the test.
    rng = random.Random(7)
    bad = ["blorgface", "snarkwit", "grumblet"]
    rows = []
    for i in range(600):
        words = prose(i, 30 + i % 50).split()
        if i % 4 == 0:
            words[5:5] = [rng.choice(bad), rng.choice(bad)]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    odd = [(1000, "stone bl0rgface river snarkw1t the", 1), (1001, "river s n a r k w i t of gruuuumblet", 1), (1002, None, 0), (1003, "", 0), (1004, "3rd river of stone", 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    labels = docs.filter("doc_id < 400").select(F.col("doc_id").alias("id"), "toxic")
    found = toxicity.toxicity_scores(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    wrong = [r.doc_id for r in found if (r.score >= 0.7) != bool(r.toxic)]
    assert not wrong
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
    assert {r.score < 0.5 for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {True}


def test_toxicity_reads_long_spellings_runs_and_final_digits(spark):
    # The "toxic" words are harmless stand-ins, made up for the test.
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = prose(i, 30 + i % 50).split()
        if i % 4 == 0:
            words[5:5] = [rng.choice(["blorgface", "snarkwit", "zob"]) for _ in range(3)]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    spellings = ["snarkw" + "i" * 25 + "t", " ".join("theriverandstonesnarkwitofthecloud"), "z o b", "snarkwi7", "the-river-of-stone-and-sn4rkwit"]
    odd = [(1000 + i, f"stone river {s} the", 1) for i, s in enumerate(spellings)]
    odd += [(1100, "stone river " + " ".join("theriverandstoneofthecloud") + " the", 0), (1101, "stone4 river7 the", 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int")
    found = toxicity.toxicity_scores(docs, docs.filter("doc_id < 400").select(F.col("doc_id").alias("id"), "toxic")).collect()
    assert not [r.text for r in found if (r.score >= 0.7) != bool(r.toxic)]


def test_regression_finds_the_lowest_loss_where_classes_hardly_overlap():
    rng = np.random.default_rng(3)
    labels = (rng.random(5000) < 0.1).astype(float)
    strength = np.where(labels == 1, rng.normal(5, 0.5, 5000), np.where(rng.random(5000) < 0.02, rng.normal(3, 1, 5000), 0))
    rows = np.stack([np.ones(5000), strength, 1.2 * strength + rng.normal(0, 0.1, 5000), rng.normal(5, 1, 5000)], 1)
    beta = toxicity.fitted(rows, labels, ridge=0.001)
    slope = rows.T @ (labels - 1 / (1 + np.exp(-rows @ beta))) - 0.001 * beta
    assert np.abs(slope).max() < 0.1
