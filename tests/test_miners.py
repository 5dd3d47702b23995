"""All miners against fixed answers and a brute-force search."""

import pytest

from itemweave.functions.threshold import Threshold
from itemweave.operators import vertical
from itemweave.plans import miners
from tests.helpers import as_rows, brute_force_itemsets, brute_force_tids, random_baskets

ALL = ["fpgrowth", "apriori", "vertical", "peclat", "svt"]

FIVE = [(1, "acdfgimp"), (2, "abcflmo"), (3, "bfhjo"), (4, "bckps"), (5, "aceflmnp")]


def baskets(spark, rows, item_type="string"):
    return spark.createDataFrame([(t, sorted(set(b))) for t, b in rows], f"tid long, items array<{item_type}>")


def mined(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


@pytest.fixture(scope="module")
def five(spark):
    return baskets(spark, [(t, list(s)) for t, s in FIVE])


@pytest.mark.parametrize("method", ALL)
def test_five_baskets_count_three(spark, five, method):
    got = mined(miners.MINERS[method](five, Threshold(min_count=3)))
    assert len(got) == 18
    assert got[("a", "c", "f", "m")] == 3 and got[("c",)] == 4 and ("a", "p") not in got


@pytest.mark.parametrize("method", ALL)
def test_five_baskets_count_two(spark, five, method):
    got = mined(miners.MINERS[method](five, Threshold(min_count=2)))
    by_len = [sum(1 for k in got if len(k) == n) for n in range(1, 6)]
    assert by_len == [8, 18, 17, 9, 2]


@pytest.mark.parametrize("method", ALL)
def test_binary_matrix_items(spark, method):
    rows = [(1, [1, 3, 4]), (2, [2, 3, 5]), (3, [1, 2, 3, 5]), (4, [2, 5])]
    got = mined(miners.MINERS[method](baskets(spark, rows, "int"), Threshold(min_count=2)))
    assert got == {(2,): 3, (3,): 3, (5,): 3, (2, 5): 3, (1,): 2, (1, 3): 2, (2, 3): 2, (3, 5): 2, (2, 3, 5): 2}


@pytest.mark.parametrize("method", ALL)
def test_edge_cases(spark, method):
    mine = miners.MINERS[method]
    # inclusive threshold at 1.0
    assert mined(mine(baskets(spark, [(1, "abcd"), (2, "ae")]), 1.0)) == {("a",): 2}
    # names that collide when joined without a separator
    rows = [(1, ["1", "23"]), (2, ["1", "23"]), (3, ["12", "3"]), (4, ["12", "3"])]
    assert len(mined(mine(baskets(spark, rows), Threshold(min_count=2)))) == 6
    # a wide class: all 31 subsets of five items
    wide = mined(mine(baskets(spark, [(1, "abcde"), (2, "abcde")]), Threshold(min_count=2)))
    assert len(wide) == 31
    # rare first item, adjacent rare pairs
    assert mined(mine(baskets(spark, [(1, "1"), (2, "2"), (3, "2")]), Threshold(min_count=2))) == {("2",): 2}
    adj = [(i, b) for i, b in enumerate(["12", "12", "3", "3", "4", "4"])]
    assert set(mined(mine(baskets(spark, adj), Threshold(min_count=2)))) == {("1",), ("2",), ("3",), ("4",), ("1", "2")}
    # rounding: 0.14 of 50 baskets is exactly 7
    rounding = [(i, "a") for i in range(7)] + [(i + 7, "b") for i in range(43)]
    assert mined(mine(baskets(spark, rounding), 0.14)) == {("a",): 7, ("b",): 43}
    # empty baskets count in N
    assert mined(mine(baskets(spark, [(1, "a"), (2, ""), (3, "")]), 0.5)) == {}


@pytest.mark.parametrize("method", ALL)
def test_no_rows_gives_typed_empty(spark, method):
    empty = spark.createDataFrame([], "tid long, items array<string>")
    out = miners.MINERS[method](empty, Threshold(min_count=1))
    assert out.count() == 0
    assert out.schema["items"].dataType.elementType.typeName() == "string"


@pytest.mark.parametrize("seed", [1, 2])
def test_random_baskets_match_brute_force(spark, seed):
    raw = random_baskets(seed, 300, 25, 9, hot="hot")
    df = baskets(spark, list(enumerate(raw)))
    want = brute_force_itemsets([set(b) for b in raw], 12)
    for method in ALL:
        assert mined(miners.MINERS[method](df, Threshold(min_count=12))) == want, method


def test_eclat_and_levels_return_tids(spark):
    raw = random_baskets(7, 200, 15, 7, hot="hot")
    df = baskets(spark, [(10 * i - 500, b) for i, b in enumerate(raw)])  # negative and sparse tids
    want = brute_force_tids({10 * i - 500: set(b) for i, b in enumerate(raw)}, 10)
    got = {tuple(r["items"]): r["tids"] for r in miners.eclat(df, Threshold(min_count=10)).collect()}
    assert got == want
    deepest = max(len(k) for k in want)
    level = as_rows(miners.frequent_k_itemsets(df, deepest + 2, Threshold(min_count=10)), "items", "tids")
    assert level == sorted((k, tuple(v)) for k, v in want.items() if len(k) == deepest)


def test_dense_apriori_counts_by_tidsets(spark):
    raw = [[j for j in range(1, 11) if (i * j) % 7 != 3] for i in range(120)]
    df = baskets(spark, list(enumerate(raw)), "int")
    want = brute_force_itemsets([set(b) for b in raw], 60)
    assert mined(miners.apriori(df, Threshold(min_count=60), counting="tidsets")) == want
    assert mined(miners.apriori(df, Threshold(min_count=60), counting="baskets")) == want


def test_grouped_mining_uses_each_groups_threshold(spark):
    import math

    groups = {"g1": random_baskets(11, 160, 12, 6, hot="hot"), "g2": random_baskets(12, 40, 8, 5), "g3": [["x", "y"]]}
    rows = [(i * 10 + k, g, b) for k, (g, raw) in enumerate(groups.items()) for i, b in enumerate(raw)]
    df = spark.createDataFrame(rows, "tid long, grp string, items array<string>")
    got = {(r["grp"], tuple(r["items"])): r["freq"] for r in miners.grouped_itemsets(df, 0.05).collect()}
    want = {}
    for g, raw in groups.items():
        mc = max(1, math.ceil(len(raw) * 5 / 100))
        want.update({(g, k): v for k, v in brute_force_itemsets([set(b) for b in raw], mc).items()})
    assert got == want


def test_grouped_mining_of_dense_baskets_by_date(spark):
    """Full baskets have their pairs counted from tid words, whatever the type of the groups."""
    from datetime import date

    groups = {date(2026, 1, 5): 90, date(2026, 1, 12): 200}
    raw = {g: [{i for j, i in enumerate("abcdef") if (t * (j + 2)) % 7} for t in range(n)] for g, n in groups.items()}
    rows = [(t + 1000 * k, g, sorted(b)) for k, g in enumerate(raw) for t, b in enumerate(raw[g])]
    df = spark.createDataFrame(rows, "tid long, grp date, items array<string>")
    got = {(r["grp"], tuple(r["items"])): r["freq"] for r in miners.grouped_itemsets(df, 0.5).collect()}
    assert got == {(g, k): v for g in raw for k, v in brute_force_itemsets(raw[g], groups[g] // 2).items()}


@pytest.mark.parametrize("cells", [0, 20, 60])
def test_oversized_classes_lose_no_itemsets(spark, monkeypatch, cells):
    """With some or all classes over the limit of one task, every itemset is still found."""
    from itemweave.operators import classes

    rows = random_baskets(5, 120, 8, 7, hot="a")
    expected = brute_force_itemsets([set(r) for r in rows], 12)
    monkeypatch.setattr(classes, "LOCAL_CLASS_CELLS", cells)
    for method in ("vertical", "peclat", "svt"):
        assert mined(miners.MINERS[method](baskets(spark, list(enumerate(rows))), 12)) == expected
    tids = {tuple(r["items"]): r["tids"] for r in miners.eclat(baskets(spark, list(enumerate(rows))), 12).collect()}
    assert tids == brute_force_tids({k: set(r) for k, r in enumerate(rows)}, 12)


def test_shared_classes_and_small_batches_change_nothing(spark, monkeypatch):
    """Classes are mined by many tasks, dealt into parts by word, and leave in batches of few bytes."""
    from itemweave.operators import class_words, classes

    rows = random_baskets(6, 400, 9, 8, hot="a")
    monkeypatch.setattr(classes, "TASK_WORK", 60)
    monkeypatch.setattr(classes, "BYTES_TOGETHER", 200)
    monkeypatch.setattr(class_words, "PART_CELLS", 8)
    monkeypatch.setattr(class_words, "CELLS_TOGETHER", 10)
    df = baskets(spark, list(enumerate(rows)))
    for mode in ("tidset", "mixed", "class"):
        assert mined(miners.vertical_itemsets(df, 30, mode)) == brute_force_itemsets([set(r) for r in rows], 30)
    tids = {tuple(r["items"]): r["tids"] for r in miners.eclat(df, 30).collect()}
    assert tids == brute_force_tids({k: set(r) for k, r in enumerate(rows)}, 30)


def test_frequent_items_are_reported_before_deeper_levels(spark, five, monkeypatch):
    seen = []
    monkeypatch.setattr(miners, "_grow_levels", lambda run, *a, **k: seen.append("levels") or run)
    miners.vertical_levels(five, 3, on_items=lambda n: seen.append(n))
    assert isinstance(seen[0], int) and seen[1] == "levels"


@pytest.mark.parametrize("most", [0, 200_000])
def test_rare_pairs_are_built_from_inside_baskets(spark, monkeypatch, most):
    monkeypatch.setattr(vertical, "BROADCAST_ROWS", most)
    monkeypatch.setattr(vertical, "combined_words", None)  # would go through the words of all single items
    rows = list(enumerate(["ab", "abx", "a", "a", "a", "b", "b", "b", "", "y"]))
    assert mined(miners.svt(baskets(spark, rows), Threshold(min_count=2))) == {("a",): 5, ("b",): 5, ("a", "b"): 2}
