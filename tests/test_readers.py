import pytest

from itemweave.sources.tables import baskets_from_items, normalize_baskets
from itemweave.sources.text import (
    bad_tid_lines,
    read_baskets,
    read_binary_matrix,
    read_numbered_baskets,
    read_text_lines,
    read_tid_baskets,
)
from itemweave.sources.sinks import padded_lines, write_padded_baskets
from tests.helpers import as_rows


def lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, value string")


def test_whitespace_never_gives_empty_items(spark):
    df = lines(spark, ["a\tb  c ", "  d", "", "   ", "e\x0bf\x0cg\rh", "x x y"])
    got = [r["items"] for r in read_baskets(df).collect()]
    assert sorted(map(tuple, got)) == sorted([("a", "b", "c"), ("d",), (), (), ("e", "f", "g", "h"), ("x", "y")])


def test_code_point_order(spark):
    df = lines(spark, ["9 10 É e Z"])
    assert read_baskets(df).first()["items"] == ["10", "9", "Z", "e", "É"]


def test_numbered_baskets_follow_line_id(spark):
    df = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b b")], "line_id long, value string")
    assert as_rows(read_numbered_baskets(df), "tid", "items") == [(1, ("a",)), (2, ("b",)), (3, ("c",))]


def test_tid_lines_merge_and_quarantine(spark):
    # made-up lines: bad first tokens, a split basket, an empty basket
    df = lines(spark, ["1 a b", "x a b", "", "2", "1 c a", "+3 q", "123a z", "1.5e3 w", "123456789012345678901 v", "-4 r"])
    got = as_rows(read_tid_baskets(df, on_bad="drop"), "tid", "items")
    assert got == [(-4, ("r",)), (1, ("a", "b", "c")), (2, ()), (3, ("q",))]
    bad = as_rows(bad_tid_lines(df), "line_id", "reason")
    assert bad == [(2, "bad_tid"), (3, "blank"), (7, "bad_tid"), (8, "bad_tid"), (9, "bad_tid")]
    with pytest.raises(Exception, match=r"invalid tid line \d+"):
        read_tid_baskets(df, on_bad="error").collect()


def test_binary_matrix(spark):
    df = lines(spark, ["1 0 1 1 0", "0 1 1 0 1", "1 1  1 0 1", "0 1 0 0 1", "", "0 0", "2 x 9 00 -1"])
    got = as_rows(read_binary_matrix(df, width=5), "tid", "items")
    assert got == [(1, (1, 3, 4)), (2, (2, 3, 5)), (3, (1, 2, 3, 5)), (4, (2, 5)), (5, ()), (6, ()), (7, (1, 3, 5))]
    padded = as_rows(padded_lines(read_binary_matrix(df, width=5), 5), "tid", "value")
    assert padded[0] == (1, "1 3 4 0 0") and padded[4] == (5, "0 0 0 0 0")


def test_padded_too_wide_fails(spark, tmp_path):
    b = spark.createDataFrame([(1, [1, 2, 3])], "tid long, items array<int>")
    with pytest.raises(Exception, match="wider"):
        write_padded_baskets(b, str(tmp_path / "out"), 2)


def test_text_files_numbered_across_splits(spark, tmp_path):
    folder = tmp_path / "text"
    folder.mkdir()
    expected = []
    for f in range(3):
        rows = [f"{f}-{i} x" for i in range(3000)]
        (folder / f"part{f}.txt").write_text("\n".join(rows) + "\n")
        expected += rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_text_lines(spark, str(folder)).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["line_id"] for r in got] == list(range(1, 9001))
    assert [r["value"] for r in got] == expected


def test_normalize_and_items(spark):
    raw = spark.createDataFrame(
        [(1, ["b", None, "a", "a"]), (1, ["c"]), (2, None), (3, []), (3, [None]), (4, ["A", "a "])],
        "tid long, items array<string>",
    )
    got = as_rows(normalize_baskets(raw), "tid", "items")
    assert got == [(1, ("a", "b", "c")), (2, ()), (3, ()), (4, ("A", "a "))]
    with pytest.raises(Exception, match="repeated item"):
        normalize_baskets(raw, on_duplicate="error").collect()
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "tid long, item string")
    assert as_rows(baskets_from_items(rows), "tid", "items") == [(1, ("x",)), (2, ())]


def test_no_rows(spark):
    empty = spark.createDataFrame([], "line_id long, value string")
    assert read_tid_baskets(empty, on_bad="drop").count() == 0
