"""Similar embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from itemweave.llm import embedding_duplicates as embeddings


def test_links_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 40)
    monkeypatch.setattr(embeddings, "BLOCK", 25)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 32))
    vectors = np.repeat(centres, 25, axis=0) + 0.12 * rng.standard_normal((300, 32))
    vectors[1] = vectors[0]
    odd = [(900, None), (901, []), (902, [0.0] * 32), (903, [float("nan")] * 32), (904, [1.0, 2.0]), (905, [None] + [1.0] * 31)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embeddings.with_similar_vectors(frame).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= 0.9
    assert [found[k]["n_links"] for k in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[k]["component_id"] == k // 25 * 25 for k in range(300))
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k, _ in odd)
    assert embeddings.with_similar_vectors(frame.limit(0)).count() == 0


def test_vectors_of_every_size_are_compared(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 40)
    rng = np.random.default_rng(3)
    vectors = [v for size, n in [(32, 60), (16, 50), (8, 2)] for v in np.repeat(rng.standard_normal((n // 2, size)), 2, axis=0)]
    for k in range(1, len(vectors), 2):
        vectors[k] = vectors[k] + 0.01 * (k % 4 == 1)  # half are exact copies
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embeddings.with_similar_vectors(frame).collect()}
    assert all(found[k]["component_id"] == k // 2 * 2 for k in found) and len(found) == len(vectors)
    assert all(r["n_links"] == 1 for r in found.values())


def test_leaves_stay_small_when_the_sample_runs_out(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 20)
    monkeypatch.setattr(embeddings, "SAMPLE", 160)
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((1500, 48)), 2, axis=0)
    vectors[1::2] += 0.42 * rng.standard_normal((1500, 48))  # cosines near 0.9
    largest = []
    split = embeddings.split_large_leaves

    def watched(placed, *args):
        split_up = split(placed, *args)
        for table in (placed, split_up):
            counts = table.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count()
            largest.append(counts.agg(F.max("count")).first()[0])
        return split_up

    monkeypatch.setattr(embeddings, "split_large_leaves", watched)
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["n_links"] for r in embeddings.with_similar_vectors(frame).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (units @ units.T >= 0.9).sum(axis=1) - 1
    assert largest[0] > 500 and largest[1] <= 300
    assert expected.sum() > 500 and sum(found.values()) >= 0.95 * expected.sum()
    assert all(found[k] <= n for k, n in enumerate(expected))
