"""Each operator against a plain version of what it computes.  All texts,
addresses and numbers are made up for the tests."""

import base64
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from stockpilot.llm import (byte_pairs, components, decontamination, line_runs, neighbours, personal_data, quality,
                            similar_documents, token_rollup, toxicity)

WORDS = "the of soap bottle blue green café ñandú 12 order paint".split()
ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "x"), (94, "é" * 3000), (95, "same words here"), (96, "same words here")]


def prose(order, n):
    return " ".join(order.choices(WORDS, k=n))


def small_corpus(seed=1, n=40):
    order = random.Random(seed)
    base = [prose(order, order.randint(1, 60)) for _ in range(n // 2)]
    near = [re.sub(r"soap", "Soap", t, count=1) + order.choice(["", " end", "\nblue line of text"]) for t in base]
    return [*enumerate(base + near), *ODD]


def as_words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_match_a_word_by_word_search(spark, texts):
    rows = small_corpus()
    items = [(1, rows[3][1]), (2, "blue soap"), (3, None), (4, "..."), (None, "café ñandú"), (2, rows[8][1]), (2, rows[8][1])]
    windows = {}
    for item, text in items:
        words = as_words(text, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        for at in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[at:at + 10]), set()).add(item)
    want = []
    for doc, text in rows:
        words = as_words(text, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        hit, held = set(), set()
        for window, ids in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= ids
        want.append((doc, len(words), len(hit), sorted(str(i) for i in held if i is not None)))
    found = decontamination.contaminated_words(
        texts(rows), spark.createDataFrame(items, "item_id long, text string"), filter_log2_bits=16)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    nothing = decontamination.contaminated_words(texts(rows), spark.createDataFrame([], "item_id long, text string"))
    assert {r["n_hit"] for r in nothing.collect()} == {0}


def test_repeated_lines_stay_in_the_first_document_only(spark, texts):
    rows = [(1, "A long line of text\nshort\nA long line of text"), (2, " a LONG line of text \nshort\nown text of two"),
            (3, "own text of two\n\nlast"), *ODD]
    kept = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_runs.dedupe(texts(rows), 3).collect()}
    assert kept[1] == (rows[0][1], 3, 0)
    assert kept[2] == ("short\nown text of two", 3, 1)
    assert kept[3] == ("\nlast", 3, 1)
    assert kept[90] == kept[91] == ("", 1, 0)
    assert kept[95][0] == "same words here" and kept[96] == ("", 1, 1)


def test_runs_are_merged_and_batches_can_be_repeated(spark, texts, tmp_path):
    runs = line_runs.LineRuns(spark, str(tmp_path), fanout=2, buckets=2)
    lost = [runs.add(texts([(i, f"a line that everyone has\nline number {i} alone")]), f"day {i}").count() for i in range(5)]
    assert lost == [0, 1, 1, 1, 1]
    assert len(runs.live()) < 5
    assert runs.add(texts([(1, "another text of this day")]), "day 1").count() == 1
    assert len(runs.log()) == len(line_runs.LineRuns(spark, str(tmp_path), fanout=2, buckets=2).log())


def test_repeated_rows_lose_the_same_lines(spark, texts):
    rows = [(1, "first common line\nonly here it is"), (2, "first common line\nanother text"), (2, "first common line\nanother text"),
            (3, "a shared identity"), (3, "a line nobody else holds\nfirst common line")]
    kept = sorted((r["doc_id"], r["text"], r["n_dropped"]) for r in line_runs.dedupe(texts(rows), 2).collect())
    assert kept == [(1, "first common line\nonly here it is", 0), (2, "another text", 1), (2, "another text", 1),
                    (3, "a line nobody else holds", 1), (3, "a shared identity", 0)]


def test_token_ids_equal_those_of_the_tokenizer_library(spark, texts):
    lines = byte_pairs.read_vocabulary(byte_pairs.default_vocabulary())
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    order = random.Random(5)
    rows = small_corpus() + [(200 + i, "".join(order.choices([*WORDS, " ", "  ", "\n", "!?", "漢", "'s", "aaaa"], k=60)))
                             for i in range(200)]
    found = byte_pairs.decode(byte_pairs.encode(texts(rows))).collect()
    given = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        assert r["ids"] == library.encode_ordinary(given[r["doc_id"]] or "")
        assert bytes(r["decoded"]) == (given[r["doc_id"]] or "").encode()


def test_frequent_words_stay_remembered(monkeypatch):
    made = Counter()
    monkeypatch.setattr(byte_pairs, "_REMEMBERED", 8)
    remembered = byte_pairs.Remembered(lambda word: made.update([word]) or word.encode())
    for i in range(100):
        assert remembered["often"] == b"often" and remembered[f"rare {i}"] == f"rare {i}".encode()
        assert len(remembered) + len(remembered.older) <= 8
    assert made["often"] == 1


def test_similar_documents_match_all_pairs(texts):
    rows = small_corpus(n=60)
    sets = {}
    for doc, text in rows:
        words = as_words(text, "[^\x20\x09-\x0D]+")
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = similar_documents.groups(texts(rows), log2_bits=16).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        doc: (len(own), group[doc]) for doc, own in sets.items()}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(60)] + [(101, 100), (100, 100), (100, 101)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_nearest_vectors_against_all_distances(spark):
    order = np.random.default_rng(3)
    points = order.normal(size=(600, 8)).astype(np.float32)
    points[5:25] = points[4]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found = neighbours.nearest(vectors, vectors.where("id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(600), far))[:10]
        assert sorted(own["rank"]) == list(range(1, 11))
        assert np.allclose(own["score"], far[own["id"]])
        hits += len(set(best) & set(own["id"]))
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 300


def test_nearest_vectors_are_found_far_from_landmarks(spark):
    order = np.random.default_rng(8)
    points = order.normal(size=(5000, 40))
    points[:60] = points[0] + 0.01 * order.normal(size=(60, 40))
    points = points.astype(np.float32)
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "row long, vector array<float>")
    nodes = nodes.withColumn("id", F.xxhash64("vector")).localCheckpoint()
    asked = nodes.where("row % 50 = 0 OR row < 60").select(F.col("row").alias("query"), F.col("vector").alias("point"))
    found = neighbours.search(nodes.select("id", "vector"), neighbours.build_graph(nodes.select("id", "vector")), asked,
                              10, landmarks=50).join(nodes, "id").select("query", "row").toPandas()
    hits = {True: [], False: []}
    for query, own in found.groupby("query"):
        far = ((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1)
        hits[query < 60].append(len(set(np.argsort(far)[:10]) & set(own["row"])))
    assert len(hits[True]) == 60 and len(hits[False]) == 98
    assert np.mean(hits[True]) >= 9 and np.mean(hits[False]) >= 9


def test_walks_go_on_until_nothing_nearer_is_left(spark):
    nodes = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(300)], "id long, vector array<float>")
    graph = spark.createDataFrame([(i, i + step, float(step)) for i in range(300) for step in range(1, 11) if i + step < 300],
                                  "id long, other long, far float")
    asked = spark.createDataFrame([(i, [i + 0.25, 1.0]) for i in range(0, 300, 20)], "query long, point array<float>")
    found = neighbours.search(nodes, graph, asked, 1, width=8, landmarks=3).collect()
    assert {r["query"]: r["id"] for r in found} == {i: i for i in range(0, 300, 20)}


def test_well_formed_personal_data_match_plain_patterns(texts):
    text = "Write to a.b@c.example.org, call +1 (555) 010-9999 or 10.0.0.1; card 4111 1111 1111 1111, not 10.0.0.999."
    found = {r["doc_id"]: r for r in personal_data.find(texts([(1, text), *ODD])).collect()}
    assert [(personal_data.KINDS[s["kind"]], text[s["start"]:s["end"]]) for s in found[1]["base"]] == [
        ("email", "a.b@c.example.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111")]
    assert set(map(tuple, found[1]["base"])) <= set(map(tuple, found[1]["spans"]))
    assert not found[90]["spans"] and not found[94]["spans"]


def test_voting_finds_personal_data_that_no_fixed_pattern_covers(texts):
    """All names, numbers and tokens are made up for this test."""
    order = random.Random(5)

    def digits(n):
        return "".join(order.choices("0123456789", k=n))

    def card():
        body = "4" + digits(14)
        return next(body + d for d in "0123456789" if personal_data.luhn(body + d))

    def wrong_card():
        number = card()
        return number[:-1] + str((int(number[-1]) + 1) % 10)

    personal = [
        lambda: ("card", "paid with card ", ".".join(re.findall("....", card()))),
        lambda: ("phone", "phone ", f"({digits(3)}) 555-01{digits(2)}"),
        lambda: ("email", "write to ", f"ana.{digits(2)} (at) example (dot) org"),
        lambda: ("secret", 'token = "', "".join(order.choices("0a1b2c3d4e5f", k=40)))]
    harmless = [lambda: ("card", "parcel ", wrong_card()), lambda: ("phone", "since ", f"20{digits(2)}-10-12"),
                lambda: ("secret", "see docs/", "reference-manual-of-2024/index")]
    rows, wanted = [], set()
    for i in range(400):
        kind, lead, value = order.choice(personal if i % 2 else harmless)()
        before = prose(order, 5) + " " + lead
        rows.append((i, before + value + ('" ' if kind == "secret" else " ") + prose(order, 4)))
        if i % 2:
            wanted.add((i, kind, len(before), len(before) + len(value)))
    rows += [(1000 + i, f"{prose(order, 4)} {card()} {prose(order, 4)}") for i in range(100)]
    found = personal_data.find(texts(rows)).where("doc_id < 1000").collect()
    assert not any(r["base"] for r in found)
    spans = {(r["doc_id"], personal_data.KINDS[s["kind"]], s["start"], s["end"]) for r in found for s in r["spans"]}
    assert len(spans & wanted) >= 0.95 * len(wanted)
    assert len(spans - wanted) <= 0.05 * len(spans)


def test_votes_reveal_how_reliable_each_labeler_is():
    order = np.random.default_rng(4)
    truth = order.random(20000) < 0.4
    right = np.array([0.95, 0.85, 0.8, 0.7, 0.65])
    said = np.where(order.random((20000, 5)) < right, truth[:, None], ~truth[:, None])
    votes = np.where(order.random((20000, 5)) < 0.2, 1, 2 * said)
    kinds, counts = np.unique(votes, axis=0, return_counts=True)
    _, table = personal_data.reliabilities(kinds, counts.astype(float), np.zeros(len(kinds), bool), rounds=300)
    assert np.abs(table[:, 1] - right).max() < 0.06 and np.abs(table[:, 0] - (1 - right)).max() < 0.06


def test_quality_and_toxicity_on_held_out_texts(spark, texts):
    order = random.Random(2)
    plain = [prose(order, 80) for _ in range(160)]
    loud = [t.upper().replace(" ", "!! ") for t in plain[:80]]
    rude = [t.replace("soap", "wretched fool").replace("paint", "rotten swine") for t in plain[80:]]
    docs = texts([*enumerate(plain + loud + rude), *((1000 + i, t) for i, t in ODD)])
    labels = spark.createDataFrame([(i, int(not 160 <= i < 240), int(i >= 240)) for i in range(320) if i % 3],
                                   "doc_id long, quality int, toxic int")
    worth = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert np.mean([(worth[i] >= 0.7) == (not 160 <= i < 240) for i in range(0, 320, 3)]) > 0.95
    toxic = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([(toxic[i] >= 0.5) == (i >= 240) for i in range(0, 320, 3)]) > 0.9
    assert all(0 <= s <= 1 for s in [*worth.values(), *toxic.values()]) and len(toxic) == 320 + len(ODD)


@pytest.mark.parametrize("labelled", [[], [(i, 0) for i in range(20)], [(i, 1) for i in range(20)],
                                      [(i, int(i < 7)) for i in range(40)]])
def test_no_text_is_dropped_as_toxic_without_labels_of_both_kinds(spark, texts, tmp_path, labelled):
    spark.createDataFrame(labelled, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = small_corpus()
    kept = corpus_pipeline.drop_toxic(spark, texts(rows), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, _ in rows)


def test_token_totals_follow_revisions_and_repeated_commits(spark, texts, tmp_path):
    docs = spark.createDataFrame([(1, "soap and paint", "a", "en"), (2, "soap", "a", None), (3, None, "b", "en")],
                                 "doc_id long, text string, source string, lang string")
    counted = token_rollup.with_tokens(docs)
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    rollup.commit(1, token_rollup.changes(None, counted))
    longer = token_rollup.with_tokens(docs.where("doc_id = 1").selectExpr("doc_id", "text || ' soap' AS text", "source", "lang"))
    for _ in range(2):
        rollup.commit(2, token_rollup.changes(counted.where("doc_id < 3"), longer))
    lengths = {r["doc_id"]: r["tokens"] for r in counted.collect()}
    assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in rollup.totals().collect()} == {
        ("a", "en"): (1, lengths[1] + longer.first()["tokens"] - lengths[1]), ("b", "en"): (1, 0)}


def test_empty_tables_give_empty_results(spark, texts):
    docs = texts([])
    results = [decontamination.contaminated_words(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string")),
               byte_pairs.encode(docs), similar_documents.groups(docs, log2_bits=16), personal_data.find(docs),
               line_runs.dedupe(docs)]
    assert [r.count() for r in results] == [0] * 5


def test_quality_learns_from_every_group_of_texts(spark):
    """Only one text in forty tells which mark good texts bear; all count."""
    rows = [(i, ("plain words here " * (1 + i % 5)) + ("!" * 9 if i % 40 == 0 else ""), int(i % 40 == 0 or i % 2)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    whole, parts = (quality.train(docs, docs, group_texts=n) for n in (400, 100))
    x = np.vstack([quality.figures(pa.array([text])) for _, text, _ in rows])
    assert np.allclose(whole.centre, x.mean(axis=0)) and np.allclose(parts.centre, x.mean(axis=0))
    good = np.array([mark for *_, mark in rows]) == 1
    for model in (whole, parts):
        assert np.isclose(model.threshold, np.quantile(model.worth(x), (~good).mean()))
        assert model.worth(x)[::40].min() > np.delete(model.worth(x), np.s_[::40]).max()


def test_quality_without_labels_of_both_kinds_keeps_all(spark, texts):
    docs = texts([*ODD, (1, "a plain sentence about soap")])
    for rows in ([], [(1, 1)], [(1, 0), (95, 0)]):
        model = quality.train(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
        assert {round(r["score"], 9) for r in quality.score(docs, model).collect()} == {0.7}


def test_toxicity_learns_from_cuts_of_long_texts(spark, texts):
    """Made-up texts, of which a cut is enough to learn from."""
    order = random.Random(3)
    rows = [(i, " ".join(order.choices(["vile", "grukk", "snarf"] if i % 2 else WORDS, k=400))) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows[:60]], "doc_id long, toxic int")
    model = toxicity.train(texts(rows), labels, toxicity.Bounds(text_chars=600))
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score(texts(rows), model).collect()}
    assert all((found[i] >= 0.5) == (i % 2 == 1) for i in range(60, 80))


def test_sets_around_one_centre_meet_only_if_they_can_link(spark):
    # All share one n-gram (0) that their centre lacks; only the last two share enough of them.
    rows = [(i, 100, i, 999, 84, [0, *range(10 * i, 10 * i + 6)]) for i in range(1, 31)]
    rows += [(i, 100, i, 999, 84, [0, *range(900, 906)]) for i in (31, 32)]
    placed = spark.createDataFrame(rows, "whole long, n long, component long, centre long, common int, beyond array<long>")
    assert [tuple(r) for r in similar_documents._around_centres(placed, 80).collect()] == [(31, 32)]
