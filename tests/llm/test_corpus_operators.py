"""Corpus operators against plain Python versions, on small invented rows with odd ones among them."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import byte_bpe, chat, language_model, near_duplicates, neighbours, packing, quality, rules, toxicity, urls
from rivulet.llm.elias_fano import EliasFano, PairTrie
from rivulet.llm.words import word_hashes

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SOME = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: nulls, repeats, near copies, white space only, other scripts, one very long text."""
    rng = np.random.default_rng(3)
    vocabulary = SOME.split() + ["Été", "größe,", "漢字", "x<y", "don't", "ALPHA."]
    rows = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 90)))) for i in range(60)]
    base = " ".join(f"w{i}" for i in range(100))
    rows += [(100, base), (101, base), (102, base + " end"), (103, base.replace("w50 ", "")), (104, "w1 " + base[: len(base) // 2])]
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "one"), (204, "one"), (None, "one two"), (205, "a\na\n\na b"), (7, rows[7][1])]
    return rows + [(300, "word, " * 9000), (301, "x" * 70_000 + " y")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ("en", None)[len(t or "") % 2], f"s{(i or 0) % 3}", "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").repartition(3)


def empty(docs):
    return docs.limit(0)


def test_words_of_null_and_long_texts():
    hashes, counts = word_hashes(pa.array(["A b", None, "", " c  B\n"]))
    assert counts.tolist() == [2, 0, 0, 2] and hashes[1] == hashes[3] and hashes[0] != hashes[1]


def test_elias_fano_reads_every_value():
    for values in ([0], [5, 5, 9, 1000], np.sort(np.random.default_rng(1).integers(0, 2**62, 3000)), range(200)):
        values = np.array(values, np.uint64)
        stored = EliasFano(EliasFano.parts(values))
        assert (stored.get(np.arange(len(values))) == values).all()
    trie = PairTrie.build(np.array([3, 9], np.uint64), np.array([0, 0, 1]), np.array([4, 7, 4]), np.array([1, 2, 3]))
    known, value = trie.find(np.array([3, 5, 9], np.uint64), np.array([2, 1, 1]), np.array([7, 8, 4, 4], np.uint32))
    assert known.tolist() == [True, False, False, True] and value.tolist() == [2, 0, 0, 3]


def test_language_model(docs, texts):
    scored = language_model.score_texts(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 1)
    split = [(i, WORDS.findall(lowered(t)) + [None]) for i, t in texts]
    words, pairs = Counter(), Counter()
    for i, tokens in split:
        if (i or 0) % 4 != 1:
            words.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    totals = language_model.Totals(sum(words.values()), len(words), sum(n == 1 for n in words.values()))
    s = language_model.STRENGTH

    def probability(v, w):
        return (pairs[v, w] + s * float(totals.word(np.array([words[w]]))[0])) / (words[v] + s)

    expected = sorted(
        (str(i), len(t), sum(words[w] > 0 for w in t), sum(math.log10((words[w] + 1) / (totals.tokens + totals.words + 1)) for w in t),
         sum(math.log10(probability(v, w)) for v, w in zip([None, *t], t))) for i, t in split
    )
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score) for r in scored.collect())
    assert [x[:3] for x in found] == [x[:3] for x in expected]
    np.testing.assert_allclose([x[3] for x in found], [x[3] for x in expected])
    # Quantisation changes the score of each token by half a step for the word and half for the pair at most.
    assert all(abs(x[4] - y[4]) <= x[1] / language_model.STEPS for x, y in zip(found, expected))
    assert language_model.score_texts(empty(docs), F.lit(True)).count() == 0


@pytest.mark.parametrize("score, train, label, bad", [
    (toxicity.toxicity_score, toxicity.train_toxicity, "toxic", "vilewordone"), (quality.quality_score, quality.train_quality, "quality", "$$$ %%%"),
])
def test_classifiers_learn_and_score_odd_texts(spark, docs, score, train, label, bad):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(SOME.split(), 40)) + (f" {bad}" * 4 if i % 2 else "")) for i in range(300)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    marked = int(label == "toxic")
    labels = own.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 2 == 1, marked).otherwise(1 - marked).alias(label))
    model = train(own, labels)
    held_out = own.where("doc_id >= 200").select("doc_id", score(spark, F.col("text"), model).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 2 == marked) for r in held_out]) > 0.95
    assert all(0 <= r.s <= 1 for r in docs.select(score(spark, F.col("text"), model).alias("s")).collect())
    assert train(empty(own), labels) is not None


@pytest.mark.parametrize("stage, label, bad", [
    (corpus_pipeline.drop_toxic, "toxic", "vilewordone"), (corpus_pipeline.drop_low_quality, "quality", "$$$ %%%"),
])
def test_filters_learn_from_the_tables_and_not_from_their_input(spark, scratch, stage, label, bad):
    # Invented texts; every second one has marks that its label goes by.
    rng = np.random.default_rng(6)
    rows = [(i, " ".join(rng.choice(SOME.split(), 40)) + (f" {bad}" * 4 if i % 2 else "")) for i in range(300)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    marked = int(label == "toxic")
    labels = own.select("doc_id", F.when(F.col("doc_id") % 2 == 1, marked).otherwise(1 - marked).alias(label))
    new = own.select((F.col("doc_id") + 1000).alias("doc_id"), "text")
    for name, known, kept in (("both", "true", 150), ("none", "false", 300), ("one", f"{label} = {marked}", 300)):
        own.write.parquet(f"{scratch}/{name}/documents.parquet")
        labels.where(known).write.parquet(f"{scratch}/{name}/labels.parquet")
        assert abs(stage(spark, new, f"{scratch}/{name}").count() - kept) <= 5


def test_packing(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.shared_tokenizer(open(path, encoding="utf-8").read())._tokenizer
    rows = packing.pack_documents(docs, path).collect()
    expected = []
    for i, t in texts:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        cuts = [ids[at : at + 2048] for at in range(0, len(ids), 2048)]
        expected += [(i, k, k * 2048, len(c), zlib.crc32(np.array(c, "<u4").tobytes())) for k, c in enumerate(cuts)]
    assert Counter(expected) == Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(empty(docs), path).count() == 0


def test_plan_uses_every_piece_and_exact_complements():
    plan = packing.plan_combinations({7: 3, 3: 2, 2: 2, 1: 2, 5: 2}, 10)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 10
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert used == {7: 3, 3: 2, 2: 2, 1: 2, 5: 2} and sum(t for _, t in plan) == 5


def test_byte_bpe_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(open(path, "rb").read())
    found = Counter(tuple(r) for r in byte_bpe.encoded_digests(docs, path).collect())
    assert found == Counter((i, *bpe.digest(bpe.encode(t or ""))) for i, t in texts)
    assert {r[3] for r in found} == {hashlib.sha256((t or "").encode()).hexdigest() for _, t in texts}


def test_url_rules(spark):
    rows = [(1, "http://A.example.COM/en/x?q"), (2, "https://www.example.com/en/1#t"), (3, "http://x.net/es/"), (4, "http://x.net/es"), (5, None), (6, "no scheme"), (6, "u://a.org")]
    found = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.filtered_urls(spark.createDataFrame(rows, "page_id long, url string")).collect())
    assert found == [
        (1, "a.example.com", "/en/x", "example.com/en/", "block"), (2, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (3, "x.net", "/es/", "net/es/", "block"), (4, "x.net", "/es", None, "allow"), (5, "", "", None, "allow"), (6, "", "", None, "allow"), (6, "a.org", "", None, "allow"),
    ]


def test_url_rules_do_not_judge_other_branches(spark):
    # An invented shop with 60 rare categories, and one frequent branch that a rule blocks.
    shop = [f"http://shop.net/{a}{b}/{i}" for i, (a, b) in enumerate((a, b) for a in "ghijkl" for b in "mnopqrstuv")]
    rows = list(enumerate(shop + [f"http://shop.net/es/{i}" for i in range(18)]))
    found = {r.page_id: r.verdict for r in urls.filtered_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert found == {i: "block" if "/es/" in url else "allow" for i, url in rows}


def nearest_recall(spark, matrix, queries):
    """Share of the 10 nearest rows of ``matrix`` that are found for the rows ``queries``."""
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, vector array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where(F.col("id").isin(queries))).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    hits = 0
    for q in queries:
        distance = ((matrix - matrix[q]) ** 2).sum(1)
        distance[q] = np.inf
        hits += len(found.get(q, set()) & set(np.argsort(distance)[:10].tolist()))
    return hits / (10 * len(queries))


@pytest.mark.parametrize("case", ["noisy copies", "huge vector"])
def test_nearest_vectors_in_crowded_regions(spark, case):
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((6000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if case == "noisy copies":
        matrix[:2000] = matrix[0] + 1e-7 * rng.standard_normal((2000, 32))
    else:
        matrix[5999] *= 1e9
    assert nearest_recall(spark, matrix, list(range(0, 2000, 50))) >= 0.9


@pytest.mark.parametrize("n, copies", [(1, 1), (5, 1), (11, 1), (30, 1), (1, 300)])
def test_nearest_vectors_of_small_tables_and_copies(spark, n, copies):
    matrix = np.tile(np.random.default_rng(5).standard_normal((n, 16)), (copies, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "id long, vector array<double>")
    found = {}
    for r in neighbours.nearest(table, table).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    for q in range(len(matrix)):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(1))
        order = [int(i) for i in np.lexsort((np.arange(len(matrix)), distance)) if i != q]
        assert found.get(q, []) == order[:10]


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((800, 16)))] + [(i, [1.0] * 16) for i in range(900, 930)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    usable = neighbours.usable_vectors(table, "id", "vector")
    found = {}
    for r in neighbours.nearest(usable, usable.where("id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    matrix, hits = np.array([v for _, v in rows]), 0
    ids = np.array([i for i, _ in rows])
    for q, near in found.items():
        distance = np.sqrt(((matrix - matrix[ids == q]) ** 2).sum(1))
        distance[ids == q] = np.inf
        hits += len(set(near) & set(ids[np.lexsort((ids, distance))[:10]]))
    assert len(found) == 9 and hits >= 0.9 * 90 and found[900] == list(range(901, 911))


def test_rules_measure_like_plain_python(docs, texts):
    def measures(text):
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)

    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rules.judged(docs).collect())
    assert found == Counter((i, *measures(t)) for i, t in texts)


def test_chat_round_trip(spark):
    # Invented turns; some contain the marks of the format itself.
    turns = [(1, k, ("system", "user", "assistant")[min(k, 1) + (k > 1 and k % 2 == 0)], f"&a [user]{k}</s> " + "z " * (k * 7 % 90)) for k in range(400)]
    turns += [(2, 0, None, None), (2, 0, None, None), (3, 1, "assistant", "<s>")]
    texts = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert texts.where("conv_id = 1").count() > 5
    for r in chat.read_back(texts).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and r.loss_chars == len(learnt)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_near_duplicate_groups(docs, texts):
    def shingles(text):
        words = WORDS.findall(lowered(text))
        return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))

    sets = [(i, shingles(t)) for i, t in texts]
    group = {s: s for _, s in sets}

    def root(s):
        while group[s] != s:
            s = group[s]
        return s

    for a, b in combinations([s for s in group if s], 2):
        if 100 * len(a & b) >= 80 * len(a | b):
            group[root(a)] = root(b)
    least = {}
    for i, s in sets:
        if i is not None:
            least[root(s)] = min(i, least.get(root(s), i))
    expected = Counter((i, len(s), least.get(root(s)) if s else i) for i, s in sets)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates.grouped(docs).collect()) == expected
    kept = near_duplicates.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({root(s) for _, s in sets if s}) + sum(not s for _, s in sets)
    assert near_duplicates.grouped(empty(docs)).count() == 0
