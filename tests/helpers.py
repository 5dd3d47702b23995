"""Brute-force answers used only by the tests."""

from __future__ import annotations

import random


def brute_force_itemsets(baskets: list[set], min_count: int) -> dict[tuple, int]:
    """Every itemset held by at least ``min_count`` baskets, by depth-first tid-set search."""
    index: dict = {}
    for t, b in enumerate(baskets):
        for i in b:
            index.setdefault(i, set()).add(t)
    out: dict[tuple, int] = {}

    def grow(prefix, cands):
        for k, (item, tids) in enumerate(cands):
            items = prefix + (item,)
            out[items] = len(tids)
            nxt = [(j, tids & t2) for j, t2 in cands[k + 1 :] if len(tids & t2) >= min_count]
            if nxt:
                grow(items, nxt)

    grow((), sorted((i, t) for i, t in index.items() if len(t) >= min_count))
    return out


def brute_force_tids(baskets: dict[int, set], min_count: int) -> dict[tuple, list]:
    ids = sorted(baskets)
    plain = [baskets[t] for t in ids]
    found = brute_force_itemsets(plain, min_count)
    return {k: [ids[i] for i, b in enumerate(plain) if set(k) <= b] for k in found}


def random_baskets(seed: int, n: int, n_items: int, max_len: int, hot: str | None = None) -> list[list[str]]:
    """Seeded baskets with skewed popularity; ``hot`` joins about a third of them."""
    rng = random.Random(seed)
    names = [f"i{j:02d}" for j in range(n_items)]
    weights = [1.0 / (j + 1) for j in range(n_items)]
    out = []
    for _ in range(n):
        size = rng.randint(0, max_len)
        basket = set(rng.choices(names, weights, k=size))
        if hot and rng.random() < 0.34:
            basket.add(hot)
        out.append(sorted(basket))
    return out


def as_rows(df, *cols) -> list:
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect())
