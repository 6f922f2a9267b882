"""Word-level token ids, exact clusters and spelling variants, each against a
plain version.  All texts and numbers are made up for the tests."""

import hashlib
import itertools
import math
import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockpilot.llm import bit_planes, spellings, word_merges

ODD_TEXTS = [None, "", " \n\t ", "x", "aaa aaaa", "é" * 3000, "a" * 5000, "Don't STOP'll", "ΑΣ Σας ΑΣ", "!\x1c!\x1d?",
             "ein<|endoftext|>Wort<|startoftext|>", "été ﬁn İ", "漢字 かな 12345", "՘\U00010940x \U0001f600",
             "same text", "same text"]


def test_word_ids_equal_those_of_the_library(spark, texts):
    order = random.Random(4)
    noise = ["".join(chr(order.choice([order.randrange(32, 127), order.randrange(0x3000), order.randrange(0xE000, 0x20000)]))
                     for _ in range(60)) for _ in range(300)]
    rows = list(enumerate(ODD_TEXTS + noise))
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = word_merges.decode(word_merges.encode(texts(rows))).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row["doc_id"]][1] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert bytes(row["packed"]) == np.array(ids, dtype="<u4").tobytes()
        assert (row["row"], row["n"]) == ("x", 1)
    assert word_merges.decode(word_merges.encode(texts([]))).collect() == []


def test_unknown_ids_have_no_token(spark):
    rows = spark.createDataFrame([(1, [320, 1 << 20, -1, 320]), (2, None), (3, [])], "k int, ids array<int>")
    found = {r["k"]: r["decoded"] for r in word_merges.decode(rows).collect()}
    token = found[1].split(" ")[0]
    assert found == {1: f"{token} {token}", 2: "", 3: ""}


def plain_clusters(rows, count, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:count]
    centres = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))

    for _ in range(rounds):
        members = [[v for _, v in kept if nearest(v)[1] == k] for k in range(len(centres))]
        centres = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centres, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in kept)


def test_clusters_equal_plain_arithmetic(spark):
    order = random.Random(2)
    rows = [(i, [order.gauss(0, 1) * (40 if i % 7 == 0 else 1) for _ in range(64)]) for i in range(90)]
    rows += [(200, None), (201, []), (202, [1.0] * 63), (203, [None] + [1.0] * 63), (204, [math.nan] * 64),
             (205, [math.inf] * 64), (206, [0.0] * 64), (207, [-1.0] * 64), (208, rows[3][1]), (208, rows[3][1])]
    table = spark.createDataFrame([(i, v, 5) for i, v in rows], "id long, vector array<double>, cluster int").repartition(5)
    found = bit_planes.cluster(table, clusters=6).collect()
    want = plain_clusters(rows, 6, 3)
    assert sorted((r["id"], r["cluster"], r["distance"], r["centre"]) for r in found) == want
    assert {r["inertia"] for r in found} == {sum(w[2] for w in want)}
    for r in found:
        assert r["cluster_inertia"] == sum(w[2] for w in want if w[1] == r["cluster"])


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [1e300] * 64)], "id long, vector array<double>")
    assert [tuple(r)[:5] for r in bit_planes.cluster(table).collect()] == [(1, 0, 0, 0, 0)]
    assert bit_planes.cluster(table.limit(0)).collect() == []


def within_one(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(counts):
    near = {w: [x for x in counts if within_one(w, x)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts)


def test_variants_equal_a_comparison_of_all_words(spark):
    order = random.Random(7)
    words = {"".join(order.choices("abcé", k=order.randint(1, 8))) for _ in range(500)}
    words |= {"paint" * 500, "paint" * 500 + "s", "aint" + "paint" * 499}
    counts = {w: int(5 ** order.uniform(0, 6)) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    for block in (spellings.BLOCK, 16):
        assert sorted(map(tuple, spellings.variants(table, block=block).collect())) == plain_variants(counts)
    assert spellings.variants(table.limit(0)).collect() == []


def test_words_are_counted_over_whole_texts(spark, texts):
    rows = [(1, "Bottle bottle, BOTTLE-Écru été42bottles"), (2, None), (3, ""), (4, "bottle " * 300_000), (5, "bottle"), (5, "bottle")]
    found = {r["word"]: r["n"] for r in spellings.count_words(texts(rows), shortest=3).collect()}
    assert found == {"bottle": 300_005, "Écru": 1, "été": 1, "bottles": 1}
    assert spellings.count_words(texts([])).where(F.col("n") > 0).collect() == []


def test_one_bit_plane_product_is_exact():
    values = np.array([list(itertools.islice(itertools.cycle([-5, 3, 0, 7, -8]), 64)), [100] * 64, [-1] * 64])
    assert (bit_planes.dot_products(bit_planes.pack(values), bit_planes.pack(values[:2])) == values @ values[:2].T).all()
