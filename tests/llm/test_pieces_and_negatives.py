"""SentencePiece encoding, hard negatives and token alignment against plain versions, on small invented rows."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm.hard_negatives import hard_negatives, whole_vectors
from rivulet.llm.sentence_pieces import PieceMerger, encoded
from rivulet.llm.token_alignment import USUAL, TokenizerPair, alignment_counts, byte_letters, common_ends


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: nulls, repeats, odd white space, control strings, other scripts, very long words."""
    rng = random.Random(1)
    letters = "aabcdeiou   ▁\n\t\x00　é漢字🎉<s></s>.,'0123\xad\xa0"
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randrange(40)))) for i in range(2000)]
    rows += [(9, None), (9, ""), (None, "no id"), (10, "x" * 50_000), (11, "<|endoftext|> a <s> b <0x41>")]
    return rows + [(12, "漢字" * 3000), (12, "漢字" * 3000), (13, "word, " * 20_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "clash") for row in texts], "doc_id long, text string, ids string").repartition(3)


def test_pieces_equal_those_of_the_library(spark, docs, texts):
    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    found = docs.select("doc_id", encoded(spark, F.col("text"), model).alias("e"))
    expected = [(i, tuple(library.encode(t or "", add_eos=True))) for i, t in texts]
    assert Counter((r.doc_id, tuple(r.e.ids), r.e.decoded) for r in found.collect()) == Counter((i, ids, library.decode(list(ids))) for i, ids in expected)
    assert docs.limit(0).select(encoded(spark, F.col("text"), model)).count() == 0


def test_words_with_and_without_neighbours_get_the_same_pieces():
    merger = PieceMerger(open(tokenizer_file("piece_bpe_32k.model"), "rb").read())
    # Both agendas give the same, whatever the length of a word.
    words = ["▁" + "abcdefgh"[i % 5 :] * (i % 4 + 1) for i in range(20)]
    assert merger._merged_together(words) == [merger._merged(word) for word in words]


def plain_negatives(rows, every):
    """Hard negatives by comparing everything; ``rows`` are (id, label, whole vector)."""
    found = set()
    for a, own, anchor in rows:
        if a % every:
            continue
        scored = sorted((-int(np.dot(v, anchor)), i, label) for i, label, v in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == own][:5]:
            inside = [x for x in scored if x[2] != own and 50 * -s <= 100 * -x[0] <= 95 * -s][:3]
            found |= {(a, p, k + 1, n, -s, -t) for k, (t, n, _) in enumerate(inside)}
    return found


@pytest.mark.parametrize("case", ["groups", "copies", "long", "few"])
def test_hard_negatives(spark, case):
    rng = np.random.default_rng(8)
    n = 4 if case == "few" else 900
    vectors = rng.standard_normal((n, 8)) / 3
    if case == "groups":  # close groups, most of which the tree can leave out
        vectors = vectors[rng.integers(0, 12, n)] * 3 + vectors / 20
    if case == "copies":
        vectors[:300] = vectors[0]
    if case == "long":
        vectors[7] *= 1e9
    rows = [(i, int(rng.integers(0, 3)), v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(-50, None, [1.0] * 8, ""), (-100, 1, None, ""), (-150, 1, [float("nan")] * 8, ""), (-200, 1, [None] * 8, ""), rows[0]]
    table = spark.createDataFrame(rows + odd, "key long, label int, v array<double>, id string")
    found = [tuple(r) for r in hard_negatives(whole_vectors(table, "key", "v", "label", 256), F.col("id") % 20 == 0).collect()]
    expected = plain_negatives([(i, label, np.floor(256 * np.array(v)).astype(object)) for i, label, v, _ in rows], 20)
    assert set(found) == expected and len(found) == len(expected)
    assert hard_negatives(whole_vectors(table.limit(0), "key", "v", "label", 256), F.lit(True)).count() == 0


def test_common_ends():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = (np.union1d(rng.integers(1, 300, rng.integers(1, 200)), [100, 300]) for _ in range(2))
        last = np.searchsorted(a, [100, 300])
        assert a[common_ends(a, b, np.array([0, last[0] + 1]), last)].tolist() == np.intersect1d(a, b).tolist()


def plain_alignment(texts):
    """Groups and links of every text by walking along both token lists."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, letters = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model")), byte_letters()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for doc, text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece_bytes(i)) for i in second.encode(text or "")]
        if any(b"".join(x for _, x in side) != f" {text}".encode() for side in (a, b)):
            a = b = []
        groups, linked, i, j = [], [], 0, 0
        while i < len(a):
            own, a_end, b_end = ([a[i][0]], [b[j][0]]), len(a[i][1]), len(b[j][1])
            linked.append((a[i][0], b[j][0]))
            while a_end != b_end:
                if a_end < b_end:
                    i += 1
                    own[0].append(a[i][0])
                    a_end += len(a[i][1])
                else:
                    j += 1
                    own[1].append(b[j][0])
                    b_end += len(b[j][1])
                linked.append((a[i][0], b[j][0]))
            groups.append("|".join(",".join(map(str, side)) for side in own))
            i, j = i + 1, j + 1
        rows.append((doc, len(a), len(b), groups, linked))
        counts.update(linked)
    most = defaultdict(int)
    for (_, i), n in counts.items():
        most[i] = max(most[i], n)
    return Counter(
        (doc, a, b, len(groups), len(linked), sum(counts[x] == most[x[1]] for x in linked), sum(counts[x] for x in linked),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc, a, b, groups, linked in rows
    )


def test_alignment(docs, texts):
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    expected = plain_alignment(texts)
    for common in (500_000, 40):  # with few pairs sent to every task, most are looked up by the join
        assert Counter(tuple(r) for r in alignment_counts(docs, *files, common).collect()) == expected
    assert alignment_counts(docs.limit(0), *files).count() == 0


def test_fast_encoder_gives_the_ids_of_the_tokenizer():
    definition = open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8").read()
    pair = TokenizerPair(definition, open(tokenizer_file("piece_bpe_32k.model"), "rb").read())
    tokenizer = Tokenizer.from_str(definition)
    usual = re.findall(f"[{USUAL}]", "".join(map(chr, range(0xD800))) + "".join(map(chr, range(0xE000, 0x110000))))
    texts = [f" a{c}1 {c}{c} \n{c}" for c in usual]
    assert [*map(pair._a_ids, texts)] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    # White space without end is more than the fast encoder can take.
    gap = "a" + " " * 1_000_000 + "b"
    (a, a_sizes), (b, _) = pair.encode([gap])
    assert a.tolist() == tokenizer.encode(" " + gap, add_special_tokens=False).ids and a_sizes.tolist() == [len(a)] and len(b)
