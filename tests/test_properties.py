"""Properties of the custom operators against brute-force versions."""

import csv
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpilot.operators import matching, planning, segments
from stockpilot.operators.similarity import lcs_length
from stockpilot.plans import core
from stockpilot.sources import csv_lines


def lcs_length_reference(a: str, b: str) -> int:
    """Textbook dynamic programme."""
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def similarity(a: str, b: str) -> float:
    """The score on already token-sorted strings (0 when both are empty)."""
    n = len(a) + len(b)
    return 0.0 if n == 0 else 200.0 * lcs_length(a, b) / n


def token_sort(s: str) -> str:
    return " ".join(sorted(s.split()))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="abcde ", max_size=40), st.text(alphabet="abcde ", max_size=40))
def test_lcs_matches_dynamic_programme(a, b):
    assert lcs_length(a, b) == lcs_length_reference(a, b)


def _fifo_reference(available, qtys):
    rest, out = available, []
    for q in qtys:
        a = min(rest, q)
        rest = max(rest - a, 0)
        out.append(a)
    return out


def test_fifo_closed_form_with_small_blocks(spark):
    """Allocation by prefix scan equals the sequential loop, including
    negative stock and returns, with blocks far smaller than the groups."""
    rnd = random.Random(7)
    rows, expected = [], {}
    seq = 0
    for g in range(40):
        n = rnd.randint(1, 30)
        avail = rnd.choice([rnd.randint(-10, 60), 0, 10])
        qtys = [rnd.choice([rnd.randint(-4, 15), rnd.randint(1, 9)]) for _ in range(n)]
        days = [rnd.choice([None, 1, 2, 3]) for _ in range(n)]
        order = sorted(range(n), key=lambda i: (days[i] is None, days[i] or 0, i))
        alloc = _fifo_reference(avail, [qtys[i] for i in order])
        for pos, i in enumerate(order):
            expected[seq + i + 1] = (pos + 1, alloc[pos])
        for i in range(n):
            seq += 1
            rows.append((seq, f"k{g}", float(qtys[i]),
                         None if days[i] is None else f"2024-01-0{days[i]}",
                         float(avail) if i == 0 else 999.0, True))
    df = spark.createDataFrame(rows, "row_seq long, sku_key string, qty double, d string, "
                                     "on_hand double, contested boolean")
    df = df.withColumn("order_date", F.to_date("d"))
    got = planning.allocate_fifo(df, "sku_key", block_rows=3).select(
        "row_seq", "queue_pos", "_alloc").collect()
    assert {r["row_seq"]: (r["queue_pos"], r["_alloc"]) for r in got} == expected


def _brute_force(order_keys, stock_keys, threshold=85.0):
    out = {}
    for k in order_keys:
        a = token_sort(k)
        best = None
        for s in sorted(stock_keys):
            sc = similarity(a, token_sort(s))
            if sc >= threshold and (best is None or sc > best[1]):
                best = (s, sc)
        out[k] = best or (None, None)
    return out


def test_fuzzy_equals_brute_force(spark):
    rnd = random.Random(3)
    words = ["shampoo", "hidratacao", "300ml", "500ml", "oleo", "argan", "gel", "fixador", "a",
             "b", "ab", "serum", "noturno", "1kg"]
    stock = sorted({" ".join(rnd.sample(words, rnd.randint(1, 4))) for _ in range(60)} |
                   {"a", "ab", "x y", "", "abc"})
    orders = set()
    for s in stock[:40]:
        t = list(s)
        for _ in range(rnd.randint(0, 3)):
            if t:
                t.pop(rnd.randrange(len(t)))
        orders.add("".join(t))
    orders |= {"b a", "y x", "a", "zz", "", "  ", "ab c"}
    orders = sorted(orders - set(stock))
    got = matching.fuzzy_match_keys(
        spark.createDataFrame([(k,) for k in orders], "order_key string"),
        spark.createDataFrame([(k,) for k in stock], "stock_key string"))
    result = {r["order_key"]: (r["stock_key"], r["score"]) for r in got.collect()}
    assert result == _brute_force(orders, stock)


def test_csv_split_matches_csv_module(spark):
    # Made-up export lines with quoting, empty fields and long notes.
    lines = ['a,b,c', ',x,', '"q,1",2,"say ""hi"""', '', ',,,,', '"' + "n," * 500 + '",z',
             'NA,"NA",#N/A', ' "a" ,b']
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = df.orderBy("i").select(csv_lines.field_values(csv_lines.split_fields(F.col("line")))
                                 .alias("f")).collect()
    for line, row in zip(lines, got):
        expected = next(csv.reader(io.StringIO(line)), [""]) or [""]
        expected = [None if v in csv_lines.NULL_TOKENS else v for v in expected]
        if line == ' "a" ,b':
            expected = [' "a" ', "b"]
        assert row["f"] == expected, line


def test_fuzzy_equals_brute_force_wide_alphabet(spark):
    """Many distinct characters, which share bits of the signature."""
    rnd = random.Random(11)
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789áéíóúãõçêâ-/"
    stock = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(3, 14)))
                    for _ in range(80)})
    orders = set()
    for s in stock[:60]:
        t = list(s)
        for _ in range(rnd.randint(0, 2)):
            t[rnd.randrange(len(t))] = rnd.choice(alphabet)
        orders.add("".join(t))
    orders = sorted(orders - set(stock))
    got = matching.fuzzy_match_keys(
        spark.createDataFrame([(k,) for k in orders], "order_key string"),
        spark.createDataFrame([(k,) for k in stock], "stock_key string"))
    result = {r["order_key"]: (r["stock_key"], r["score"]) for r in got.collect()}
    assert result == _brute_force(orders, stock)


def test_distant_partners_need_no_table_of_short_segments(spark, monkeypatch):
    """Segments for many edits are so short that most keys share one."""
    shares, pairs = [], segments.candidate_pairs
    monkeypatch.setattr(segments, "candidate_pairs", lambda a, b, share: shares.append(share) or pairs(a, b, share))
    monkeypatch.setattr(matching, "REVIEW_BLOCK", 7)
    rnd = random.Random(4)
    stock = sorted({"".join(rnd.choices("abcdef ghé", k=rnd.randint(1, 150))).strip() or "a" for _ in range(60)})
    orders = sorted({"".join(c for c in key if rnd.random() > 0.2) for key in stock} - set(stock))
    got = matching.fuzzy_match_keys(_keys(spark, "order_key", orders), _keys(spark, "stock_key", stock))
    assert {r["order_key"]: (r["stock_key"], r["score"]) for r in got.collect()} == _brute_force(orders, stock)
    assert shares and max(shares) <= 0.03 + 1e-9


def test_fuzzy_equals_brute_force_on_landed_keys(spark, data_root):
    folder = str(data_root / "sf0.001")
    o = core.order_lines(spark, folder).select("sku_key").distinct()
    s = core.consolidated_stock(spark, folder).select(F.col("sku_key").alias("stock_key"))
    missed = o.join(s, o["sku_key"] == s["stock_key"], "left_anti")
    orders = sorted(r["sku_key"] for r in missed.collect())
    stock = sorted(r["stock_key"] for r in s.collect())
    got = matching.fuzzy_match_keys(
        missed.select(F.col("sku_key").alias("order_key")), s)
    result = {r["order_key"]: (r["stock_key"], r["score"]) for r in got.collect()}
    assert result == _brute_force(orders, stock)


def _keys(spark, column, keys):
    return spark.createDataFrame([(k,) for k in keys], f"{column} string")


def _spelt_wrong(rnd, keys):
    """Keys with words moved and letters lost or doubled."""
    out = set()
    for key in keys:
        words = key.split(" ")
        rnd.shuffle(words)
        text = list(" ".join(words))
        for _ in range(rnd.randint(0, 4)):
            at = rnd.randrange(len(text))
            text[at:at + 1] = rnd.choice([[], [text[at]] * 2])
        out.add("".join(text))
    return out


def test_review_equals_a_comparison_with_every_stock_key(spark, monkeypatch):
    monkeypatch.setattr(matching, "REVIEW_BLOCK", 40)
    rnd = random.Random(5)
    words = ["shampoo", "hidratacao", "300ml", "oleo", "argan", "gel", "serum", "noturno", "1kg", "ação"]
    stock = {" ".join(rnd.sample(words, rnd.randint(1, 5))) for _ in range(120)} | {"gel argan", "argan gel", "", "x" * 70}
    orders = (_spelt_wrong(rnd, sorted(stock - {""})) | {"gel  argan", "zz", ""}) - stock
    want = {}
    for k in orders:
        ranked = sorted((-similarity(token_sort(k), token_sort(s)), s) for s in stock)
        if -ranked[0][0] >= 85:
            (low, first), (next_low, second) = ranked[:2]
            want[k] = (first, -low, second, -next_low)
    got = matching.match_review(_keys(spark, "order_key", sorted(orders)), _keys(spark, "stock_key", sorted(stock))).collect()
    assert {r["order_key"]: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want) > 50
    alone = matching.match_review(_keys(spark, "order_key", ["argan ge"]), _keys(spark, "stock_key", ["argan gel"])).collect()
    assert [tuple(r)[3:] for r in alone] == [(None, None)]
    assert matching.match_review(_keys(spark, "order_key", ["a"]), _keys(spark, "stock_key", [])).collect() == []


def test_approximate_match_is_true_and_nearly_complete(spark, data_root):
    folder = str(data_root / "sf0.01")
    stock = core.consolidated_stock(spark, folder).select(F.col("sku_key").alias("stock_key"))
    orders = core.order_lines(spark, folder).select(F.col("sku_key").alias("order_key")).distinct()
    orders = orders.join(stock, orders["order_key"] == stock["stock_key"], "left_anti")
    exact, near = ({r["order_key"]: (r["stock_key"], r["score"]) for r in match(orders, stock).collect()}
                   for match in (matching.fuzzy_match_keys, matching.fuzzy_match_keys_approx))
    assert near.keys() == exact.keys()
    both = [k for k, v in near.items() if v[0] is not None]
    for k in both:
        assert near[k][1] == similarity(token_sort(k), token_sort(near[k][0])) >= 85
    assert len(both) >= 0.99 * sum(v[0] is not None for v in exact.values())
    assert sum(near[k] == exact[k] for k in both) >= 0.99 * len(both)


def test_approximate_match_finds_partners_that_differ_in_more_than_two_words(spark):
    order, stock = "aloe vera creme denso facial noturno", "aloa vere crema denso facial noturno"
    got = matching.fuzzy_match_keys_approx(_keys(spark, "order_key", [order]), _keys(spark, "stock_key", [stock])).collect()
    assert [tuple(r) for r in got] == [(order, stock, similarity(order, stock))]


def test_runner_up_bounds_hold_and_spare_comparisons(spark):
    keys = ["argan gel 300ml", "argan oleo 300ml", "coco gel 300ml", "serum"]
    matched = spark.createDataFrame([("arga gel 300ml", "arga gel 300ml", "argan gel 300ml")], "key string, form string, chosen string")
    stock = spark.createDataFrame([(k, k) for k in keys], "form string, key string")
    (bound,) = matching._runner_up_bounds(matched, stock).collect()
    assert bound["least"] == max(similarity("arga gel 300ml", k) for k in keys[1:]) > 0


def test_segments_find_every_pair_within_the_share(spark):
    rnd = random.Random(9)
    left = sorted({"".join(rnd.choices("abc", k=rnd.randint(1, 16))) for _ in range(150)})
    right = sorted({"".join(rnd.choices("abc", k=rnd.randint(1, 16))) for _ in range(150)} | set(left[:20]))
    tables = [segments.signed(_keys(spark, "form", forms)) for forms in (left, right)]
    for share in (0.03, 0.15, 0.3):
        found = {tuple(r) for r in segments.candidate_pairs(*tables, share).collect()}
        assert {(a, b) for a in left for b in right if similarity(a, b) >= 100 * (1 - share) - 1e-9} <= found
