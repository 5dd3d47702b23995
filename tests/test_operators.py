"""Operators on the five-basket example and small made-up tables."""

import pytest
from pyspark.sql import functions as F

from itemweave.functions.threshold import Threshold
from itemweave.operators import baskets as bk
from itemweave.operators import indexes, patterns
from itemweave.operators.candidates import count_support, generate_candidates, prune_candidates
from itemweave.operators.support import (
    equivalence_classes,
    filter_support,
    frequent_pairs,
    item_supports,
    longest_itemsets,
    rank_items,
    sort_itemsets,
)
from itemweave.plans import miners
from tests.helpers import as_rows, brute_force_itemsets, random_baskets

FIVE = [(1, "acdfgimp"), (2, "abcflmo"), (3, "bfhjo"), (4, "bckps"), (5, "aceflmnp")]


@pytest.fixture(scope="module")
def five(spark):
    return spark.createDataFrame([(t, sorted(s)) for t, s in FIVE], "tid long, items array<string>")


@pytest.fixture(scope="module")
def level2(spark, five):
    return miners.vertical_itemsets(five, Threshold(min_count=3)).where(F.size("items") == 2)


def test_rank_items_falling(five):
    ranked = rank_items(item_supports(five).where(F.col("freq") >= 3))
    assert as_rows(ranked, "item", "rank") == [("a", 2), ("b", 3), ("c", 0), ("f", 1), ("m", 4), ("p", 5)]


def test_rank_encode_compress_and_pattern_base(five):
    ranked = rank_items(item_supports(five).where(F.col("freq") >= 3))
    enc = bk.rank_encode_baskets(five, ranked)
    assert as_rows(enc, "tid", "ranks") == [
        (1, (0, 1, 2, 4, 5)), (2, (0, 1, 2, 3, 4)), (3, (1, 3)), (4, (0, 3, 5)), (5, (0, 1, 2, 4, 5))
    ]
    weighted = bk.compress_baskets(enc)
    assert weighted.count() == 4 and weighted.where(F.col("ranks") == F.array(*[F.lit(x) for x in [0, 1, 2, 4, 5]])).first()["weight"] == 2
    cpb = bk.conditional_pattern_base(weighted)
    assert as_rows(cpb.where("suffix = 5"), "prefix", "weight") == [((0, 1, 2, 4), 2), ((0, 3), 1)]
    sums = {r["suffix"]: r["s"] for r in cpb.groupBy("suffix").agg(F.sum("weight").alias("s")).collect()}
    assert sums == {0: 4, 1: 4, 2: 3, 3: 3, 4: 3, 5: 3}
    merged = bk.merge_weighted(weighted, weighted)
    assert merged.agg(F.sum("weight")).first()[0] == 10


def test_classes_candidates_prune_count(five, level2):
    assert as_rows(equivalence_classes(level2), "prefix", "n_members") == [(("a",), 3), (("c",), 3), (("f",), 1)]
    cands = generate_candidates(level2)
    names = sorted("".join(r["items"]) for r in cands.collect())
    assert names == ["acf", "acm", "afm", "cfm", "cfp", "cmp"]
    pruned = sorted("".join(r["items"]) for r in prune_candidates(cands, level2).collect())
    assert pruned == ["acf", "acm", "afm", "cfm"]
    counts = {"".join(r["items"]): r["freq"] for r in count_support(five, cands).collect()}
    assert counts == {"acf": 3, "acm": 3, "afm": 3, "cfm": 3, "cfp": 2, "cmp": 2}


def test_count_support_zero_and_unknown_items(spark, five):
    cands = spark.createDataFrame([(["a", "b"],), (["zz", "a"],), (["b", "o"],)], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in count_support(five, cands).collect()}
    assert got == {("a", "b"): 1, ("zz", "a"): 0, ("b", "o"): 2}


def test_pairs_inside_baskets(spark):
    raw = random_baskets(3, 250, 30, 8, hot="hot")
    df = spark.createDataFrame(list(enumerate(raw)), "tid long, items array<string>")
    want = {k: v for k, v in brute_force_itemsets([set(b) for b in raw], 10).items() if len(k) == 2}
    got = {tuple(r["items"]): r["freq"] for r in frequent_pairs(df, Threshold(min_count=10)).collect()}
    assert got == want


def test_strict_filter(spark):
    rows = spark.createDataFrame([(["a"], 7), (["b"], 8)], "items array<string>, freq long")
    assert as_rows(filter_support(rows, 0.14, 50, strict=True), "items") == [(("b",),)]
    assert len(filter_support(rows, 0.14, 50).collect()) == 2


def test_vertical_index_merge_and_complements(spark, five):
    index = as_rows(indexes.to_vertical(five, Threshold(min_count=3)), "items", "tids", "freq")
    assert ((("c",), (1, 2, 4, 5), 4)) in index and len(index) == 6
    diffs = {r["items"][0]: r["tids"] for r in indexes.complement_tidsets(five, Threshold(min_count=3)).collect()}
    assert diffs == {"a": [3, 4], "b": [1, 5], "c": [3], "f": [4], "m": [3, 4], "p": [2, 3]}
    part_a = spark.createDataFrame([(["a"], [1, 2], 2)], "items array<string>, tids array<long>, freq long")
    part_b = spark.createDataFrame([(["a"], [2, 3], 2)], "items array<string>, tids array<long>, freq long")
    assert as_rows(indexes.merge_tidsets(part_a, part_b), "items", "tids", "freq") == [(("a",), (1, 2, 3), 3)]
    everywhere = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"])], "tid long, items array<string>")
    comp = as_rows(indexes.complement_tidsets(everywhere, Threshold(min_count=1)), "items", "tids")
    assert comp == [(("a",), ()), (("b",), (1,))]


def test_mixsets_choose_the_smaller_form(spark):
    rows = [(1, [1, 3, 4]), (2, [2, 3, 5]), (3, [1, 2, 3, 5]), (4, [2, 5])]
    df = spark.createDataFrame(rows, "tid long, items array<int>")
    got = {r["items"][0]: (r["kind"], r["tids"]) for r in indexes.to_mixsets(df, Threshold(min_count=2)).collect()}
    assert got[1] == ("diffset", [2, 4]) and got[2] == ("diffset", [1])
    pairs = {tuple(r["items"]): (r["kind"], r["tids"], r["freq"]) for r in indexes.extend_diffsets_pairs(df, Threshold(min_count=2)).collect()}
    # {2,5} holds all of t(2): an empty diffset relative to item 2
    assert pairs[(2, 5)] == ("diffset", [], 3)
    for (x, _), (kind, tids, freq) in pairs.items():
        fx = sum(1 for _, b in rows if x in b)
        assert (kind == "tidset") == (2 * freq < fx)
        if kind == "diffset":
            assert fx - len(tids) == freq


def test_summaries_match_definitions(spark):
    raw = random_baskets(5, 200, 12, 6, hot="hot")
    df = spark.createDataFrame(list(enumerate(raw)), "tid long, items array<string>")
    want = brute_force_itemsets([set(b) for b in raw], 8)
    found = miners.vertical_itemsets(df, Threshold(min_count=8))
    maximal = {k for k in want if not any(set(k) < set(o) for o in want)}
    closed = {k for k, f in want.items() if not any(set(k) < set(o) and want[o] == f for o in want)}
    assert {tuple(r["items"]) for r in patterns.maximal_itemsets(found).collect()} == maximal
    assert {tuple(r["items"]) for r in patterns.closed_itemsets(found).collect()} == closed
    longest = max(len(k) for k in want)
    assert {tuple(r["items"]) for r in longest_itemsets(found).collect()} == {k for k in want if len(k) == longest}
    ordered = [tuple(r["items"]) for r in sort_itemsets(found).orderBy("pos").collect()]
    assert ordered == sorted(want, key=lambda k: (len(k), k))
    n = len(raw)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in patterns.association_rules(found, n, 0.5).collect()}
    for z, fz in want.items():
        for y in z if len(z) > 1 else ():
            x = tuple(i for i in z if i != y)
            conf = fz / want[x]
            key = (x, y)
            assert (key in rules) == (conf >= 0.5)
            if key in rules:
                assert rules[key]["lift"] == pytest.approx(conf * n / want[(y,)])


def test_duplicate_items(spark):
    raw = spark.createDataFrame(
        [(1, ["a", "a", "b"]), (1, ["a", "a", "a"]), (2, ["x", None, None]), (3, ["q"]), (3, ["q"])],
        "tid long, items array<string>",
    )
    assert as_rows(bk.duplicate_items(raw), "tid", "item", "n") == [(1, "a", 3)]


def test_vertical_steps_on_tid_arrays(spark, five):
    index = indexes.to_vertical(five, Threshold(min_count=3))
    pairs = indexes.extend_tidsets(index, 3)
    names = {"".join(r["items"]): r["tids"] for r in pairs.collect()}
    assert names["ac"] == [1, 2, 5] and names["cp"] == [1, 4, 5] and len(names) == 7
    triples = generate_candidates(pairs.select("items", "freq"))
    held = {"".join(r["items"]): r["freq"] for r in indexes.supporting_transactions(pairs, triples).collect()}
    assert held == {"acf": 3, "acm": 3, "afm": 3, "cfm": 3, "cfp": 2, "cmp": 2}
    mixed = indexes.extend_diffsets(index.withColumn("kind", F.lit("tidset")), 3)
    for r in mixed.collect():
        first = "".join(r["items"][:1])
        fx = {"a": 3, "c": 4, "f": 4, "m": 3}[first]
        assert (r["kind"] == "tidset") == (2 * r["freq"] < fx)
        assert (len(r["tids"]) if r["kind"] == "tidset" else fx - len(r["tids"])) == r["freq"]


def test_complements_of_many_sparse_items(spark):
    """There is no limit on the number of items, and sparse ones keep their tidsets."""
    rows = [(t, [f"i{t * 50 + k:05d}" for k in range(50)]) for t in range(100)]
    sparse = spark.createDataFrame(rows, "tid long, items array<string>")
    assert indexes.to_mixsets(sparse, Threshold(min_count=1)).where("kind = 'tidset'").count() == 5000
    lengths = indexes.complement_tidsets(sparse, Threshold(min_count=1)).selectExpr("size(tids) as n").distinct()
    assert [r["n"] for r in lengths.collect()] == [99]


def test_days_and_weeks_are_utc_in_any_session(spark):
    from itemweave.functions.days import utc_day, utc_week

    before = spark.conf.get("spark.sql.session.timeZone")
    times = spark.sql("select timestamp_seconds(1772409600 - 1) as t")  # Sunday 2026-03-01 23:59:59 UTC
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = times.select(utc_day(F.col("t")).cast("string"), utc_week(F.col("t")).cast("string")).first()
            assert tuple(row) == ("2026-03-01", "2026-02-23")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_line_terminator_after_a_cell_is_no_integer(spark):
    from itemweave.functions.tokens import present_columns

    cells = spark.createDataFrame([(["1", "1\u0085", "2"],)], "cells array<string>")
    assert cells.select(present_columns(F.col("cells"))).first()[0] == [1, 3]


def test_best_itemsets_without_a_threshold_keep_ties(spark):
    from itemweave.plans.miners import top_itemsets

    few = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, []), (4, ["d"])], "tid long, items array<string>")
    found = {tuple(r["items"]): (r["freq"], r["rank"]) for r in top_itemsets(few, 2).collect()}
    assert found == {("a", "b"): (2, 1), ("a", "c"): (1, 2), ("b", "c"): (1, 2), ("a", "b", "c"): (1, 2)}
    assert len(top_itemsets(few, 100).collect()) == 4
    assert top_itemsets(few.limit(0), 5).count() == 0


def test_one_spelling_for_each_product(spark):
    from itemweave.sources.tables import one_spelling

    raw = ["  SKU-1\t ", "Café  Noir", "CAFE\u0301 NOIR", " \n", None, " x"]
    rows = spark.createDataFrame([(x,) for x in raw], "item string").select(one_spelling(F.col("item")).alias("item")).collect()
    assert [r["item"] for r in rows] == ["sku-1", "café noir", "café noir", None, None, " x"]


def test_text_files_are_mined_in_their_layout(spark, tmp_path):
    from itemweave.plans.jobs import mine_text_files

    (tmp_path / "tids.txt").write_text("1 a b\nx a\n2 a\n+1 c\n\n")
    (tmp_path / "cells.txt").write_text("1 0 1\n\n0 0 2\n")
    mined = mine_text_files(spark, str(tmp_path / "tids.txt"), "tid", 1.0, output=str(tmp_path / "out"))
    assert [tuple(r) for r in mined.frame.collect()] == [(["a"], 2)]
    assert [r["value"] for r in spark.read.text(mined.outputs["lines"]).collect()] == ["[a], 2"]
    assert [tuple(r) for r in mine_text_files(spark, str(tmp_path / "cells.txt"), "matrix", 0.5).frame.collect()] == [(["3"], 2)]
    assert sorted(r["value"] for r in spark.read.text(mined.outputs["quarantine"]).collect()) == ["", "x a"]
    held = mine_text_files(spark, str(tmp_path / "tids.txt"), "tid", 0.1, method="eclat", max_len=1)
    assert sorted(map(tuple, held.frame.collect())) == [(["a"], 2, [1, 2]), (["b"], 1, [1]), (["c"], 1, [1])]
    assert "a:{1, 2}" in [r["value"] for r in spark.read.text(held.outputs["lines"]).collect()]


def test_top_itemsets_are_mined_from_the_support_of_the_last_pair(spark):
    from itemweave.plans.miners import top_threshold

    # The two most popular items are never bought together.
    rows = [["a"]] * 90 + [["b"]] * 80 + [["c", "d"]] * 50 + [["c", "e"]] * 20
    baskets = spark.createDataFrame(list(enumerate(rows)), "tid long, items array<string>")
    assert [top_threshold(baskets, k) for k in (1, 2, 3)] == [50, 20, 1]


def test_apriori_trims_baskets_to_what_candidates_need(spark):
    from itemweave.plans.miners import trimmed_baskets

    baskets = spark.createDataFrame([(1, ["a", "b", "c", "x"]), (2, ["a", "b", "x"]), (3, ["x"])], "tid long, items array<string>")
    candidates = spark.createDataFrame([(["a", "b", "c"],)], "items array<string>")
    assert [tuple(r) for r in trimmed_baskets(baskets, candidates, 3).collect()] == [(1, ["a", "b", "c"])]


def test_large_classes_are_paired_in_blocks(spark, monkeypatch):
    from itemweave.operators import support

    level = spark.createDataFrame([([i],) for i in range(40)], "items array<int>")
    for block in (7, 500):
        monkeypatch.setattr(support, "CLASS_BLOCK", block)
        pairs = [tuple(r["items"]) for r in generate_candidates(level).collect()]
        assert sorted(pairs) == [(i, k) for i in range(40) for k in range(i + 1, 40)]


def test_merging_an_index_shares_a_large_table_among_more_tasks(spark, tmp_path, monkeypatch):
    from itemweave import session
    from itemweave.plans import queries

    rows = [(t, item, f"2026-0{1 + t % 3}-10 08:00:00") for t in range(300) for k, item in enumerate("abc") if t % (k + 1) == 0]
    df = spark.createDataFrame(rows + [(7, None, None), (8, "c", None)], "tid long, item string, at string")
    df.select("tid", "item", F.to_timestamp("at").alias("event_time")).write.parquet(str(tmp_path / "basket_items.parquet"))
    monkeypatch.setattr(session, "PART_ROWS", 20)
    merged = queries.merge_tidsets(spark, str(tmp_path))
    assert merged.rdd.getNumPartitions() == 28
    want = {"a": range(300), "b": range(0, 300, 2), "c": sorted([8, *range(0, 300, 3)])}
    assert {r["items"][0]: (r["tids"], r["freq"]) for r in merged.collect()} == {k: (list(v), len(v)) for k, v in want.items()}


def test_tid_lists_are_gathered_as_words(spark, monkeypatch):
    """No row is made for a single tid, and keys are opened a few at a time."""
    from itemweave.operators import vertical

    monkeypatch.setattr(vertical, "WORDS_TOGETHER", 3)
    want = {"a": list(range(-70, 400)), "b": [5], "c": [63, 64, 127, 128], "d": [2**40, 2**40 + 63], "e": list(range(0, 900, 3))}
    tids = spark.createDataFrame([(k, t) for k, v in want.items() for t in v], "item string, tid long")
    lists = vertical.tids_from_words(vertical.words_from_tids(tids, key="item").coalesce(1), key="item")
    assert "Generate" not in lists._jdf.queryExecution().executedPlan().toString()
    assert {r["item"]: (r["tids"], r["freq"]) for r in lists.collect()} == {k: (v, len(v)) for k, v in want.items()}


def test_counting_class_words_needs_little_memory():
    import tracemalloc

    import numpy as np

    from itemweave.operators.class_words import count_with_others

    rng = np.random.default_rng(3)
    others, x = rng.integers(0, 2**63, (150, 2000), dtype=np.uint64), rng.integers(0, 2**63, 2000, dtype=np.uint64)
    diff = rng.random(150) < 0.5
    tracemalloc.start()
    try:
        counts = {x_diff: count_with_others(x, x_diff, others, diff) for x_diff in (False, True)}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    ones = lambda words: np.bitwise_count(words).sum(dtype=int)
    assert list(counts[False]) == [ones(x & (~y if d else y)) for y, d in zip(others, diff)]
    assert list(counts[True]) == [ones(y & ~x) for y in others]
    assert peak < others.nbytes / 3
