"""Mining negatives, mixing sources and resampling against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from itemweave.llm import common, hard_negatives, importance, mixing


def test_hard_negatives_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_CELLS", 640)  # many blocks of rows and anchors
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 9, (260, 8))
    vectors[40:70] = vectors[40]  # ties
    labels = np.where(rng.random(260) < 0.4, 0, rng.integers(0, 30, 260))
    rows = [(k, int(x), v.astype(float).tolist()) for k, (x, v) in enumerate(zip(labels, vectors))]
    # Made-up rows that take no part, one of another length and a repeated one.
    odd = [(900, None, [1.0] * 8), (910, 0, None), (920, 0, [float("nan")] * 8), (930, 0, [None] * 8), (940, 0, [9.0]), (950, 1, []), rows[10]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("slot", F.lit("clash"))
    expected = set()
    for a in range(0, 260, 10):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(260), -scores)).tolist()
        for p in [i for i in order if labels[i] == labels[a] and i != a][:3]:
            near = [n for n in order if labels[n] != labels[a] and 80 * scores[p] <= 100 * scores[n] <= 100 * scores[p]]
            expected |= {(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(near[:4], 1)}
    found = hard_negatives.hard_negatives(frame, "vec_id % 10 = 0", 3, 4).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert hard_negatives.hard_negatives(frame.limit(0), "true").count() == 0


def mixed(spark, sizes: dict, **options):
    rows = [(f"{source}{k}", source, " ".join("w" * n)) for source, counts in sizes.items() for k, n in enumerate(counts)]
    return mixing.mix(spark.createDataFrame(rows, "doc_id string, source string, text string").withColumn("size", F.lit("clash")), **options)


def test_targets_go_by_weight_up_to_their_limits(spark):
    sizes = {"b": [10] * 100, "a": [1, 2, 3] * 10, None: [5] * 300, "c": [0, 0], "d": [400] * 3}
    rows = mixed(spark, sizes).collect()
    assert rows == mixed(spark, sizes).collect() and len(rows) == sum(map(len, sizes.values()))
    total = {s: sum(n) for s, n in sizes.items()}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    target, left, open_ones = {}, 1.5 * sum(total.values()), set(total)
    while full := {s for s in open_ones if left * weights[s] / sum(weights[x] for x in open_ones) > 2 * total[s]}:
        target |= {s: 2 * total[s] for s in full}
        left, open_ones = left - sum(2 * total[s] for s in full), open_ones - full
    target |= {s: left * weights[s] / sum(weights[x] for x in open_ones) for s in open_ones}
    taken = Counter()
    for r in rows:
        assert r["source_size"] == total[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
    # Whole documents are taken, so half of the largest one may be missing or too much.
    assert all(abs(taken[s] - target[s]) <= max(sizes[s]) / 2 for s in sizes)
    assert mixed(spark, {"a": [3]}).filter("size > 3").count() == 0


def test_groups_join_alike_when_there_are_too_many_to_broadcast(spark):
    rows = spark.createDataFrame([(k % 7 or None, k) for k in range(40)] + [(1, 1)] * 30, "key int, value int")
    groups = rows.filter("key > 1 or key is null").groupBy("key").agg(F.count("*").alias("n_rows"), F.sum("value").alias("total"))
    joined = [sorted(map(str, common.join_groups(rows, groups, ["key"], most).collect())) for most in (100, 3, 1)]
    assert len(joined[0]) == 70 and joined[0] == joined[1] == joined[2]


WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts with what texts can hold.
TEXTS = [None, "", " \n", "One", "a b  a-b", "ÄB äb éÉ 漢字 x", "@[`{\x7f", "the cat and the dog, " * 40, "x" * 3000 + " y", "the cat and the dog, " * 40]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_equal_a_plain_version(spark, longest, monkeypatch):
    monkeypatch.setattr(importance, "BYTES_TOGETHER", 900)
    docs = [(k, t) for k, t in enumerate(TEXTS * 3)]
    target = ["The dog", None, "x y", "a cat"]

    def buckets(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 97 for r in runs]

    s = Counter(b for _, t in docs for b in buckets(t)[1])
    t = Counter(b for text in target for b in buckets(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97)))) for b in range(97)]
    expected, enough = {}, []
    for k, text in docs:
        n, found = buckets(text)
        drawn = (int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        score = weight + math.floor(-1000 * math.log(-math.log(drawn)))
        expected[k] = [k, len(found), weight, score, None]
        enough += [(-score, k)] * (n >= 2)
    for rank, (_, k) in enumerate(sorted(enough)[: len(enough) * 40 // 100], 1):
        expected[k][4] = rank
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("clash"))
    found = importance.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"), 40, 2, longest, 97, 7)
    assert sorted(map(list, found.collect())) == list(expected.values())
    assert importance.resample(frame.limit(0), frame.limit(0)).count() == 0


def test_a_dictionary_that_starts_afresh_finds_the_same_words(monkeypatch):
    monkeypatch.setattr(importance, "KNOWN_WORDS", 30)
    scanner, rng = importance.WordScanner(), np.random.default_rng(1)
    for _ in range(20):
        texts = [" ".join(f"w{x}" for x in rng.integers(0, 60, 15)) for _ in range(3)]
        owner, sums, sizes = scanner.scan([t.encode() for t in texts])
        assert owner.tolist() == [k for k in range(3) for _ in range(15)]
        words = [w.encode() for t in texts for w in t.split()]
        assert sums.tolist() == [zlib.crc32(w) for w in words] and sizes.tolist() == [len(w) for w in words]
