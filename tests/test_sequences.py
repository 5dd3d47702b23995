"""Sequential patterns against growing every pattern by hand."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from itemweave.operators.sequences import frequent_sequences, histories


def holds(history: list[set], pattern: tuple) -> bool:
    at = 0
    for items in history:
        if at < len(pattern) and set(pattern[at]) <= items:
            at += 1
    return at == len(pattern)


def all_patterns(found: list[list[set]], least: int, items: str) -> dict[tuple, int]:
    """Grow each frequent pattern by an item in its last set or in a new one."""
    out, waiting = {}, [()]
    while waiting:
        pattern = waiting.pop()
        longer = [(*pattern, (i,)) for i in items]
        if pattern:
            longer += [(*pattern[:-1], (*pattern[-1], i)) for i in items if i > pattern[-1][-1]]
        for p in longer:
            if (freq := sum(holds(h, p) for h in found)) >= least:
                out[p] = freq
                waiting.append(p)
    return out


def test_patterns_equal_growing_them_by_hand(spark):
    rng = random.Random(5)
    rows = [(o, t, rng.choice("abcd")) for o in range(30) for t in range(rng.randint(1, 5)) for _ in range(rng.randint(1, 3))]
    odd = [(None, 1, "a"), (1, None, "a"), (99, 1, None), rows[0]]
    frame = spark.createDataFrame(rows + odd, "owner int, time int, item string")
    by_owner = {}
    for owner, time, item in rows:
        by_owner.setdefault(owner, {}).setdefault(time, set()).add(item)
    want = all_patterns([[sets[t] for t in sorted(sets)] for sets in by_owner.values()], 6, "abcd")
    found = frequent_sequences(histories(frame), 0.2).collect()
    assert len(found) == len(want) and max(map(len, want)) > 1
    assert {tuple(map(tuple, r["pattern"])): r["freq"] for r in found} == want


def test_no_history_gives_no_pattern(spark):
    empty = spark.createDataFrame([], "owner int, time int, item string")
    found = frequent_sequences(histories(empty), 0.2)
    assert found.columns == ["pattern", "freq"] and found.filter(F.col("freq") >= 0).count() == 0
