"""Importance resampling: draw the documents that are most like a target collection.

Runs of words are hashed into buckets.  A bucket's gain is the log ratio of its
share among the target's runs and among the documents'; a document's weight is
the mean gain of its runs.  With Gumbel noise added to the weights, the highest
scores are a draw without replacement in proportion to the importances.

Texts are read by an Aho-Corasick automaton over the words met so far, each
between its delimiters.  A match hands over the word's checksum and length, and
the checksum of a run follows from those of its words, so a known word is hashed
once in the life of a worker.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from itemweave.llm.common import per_process, table
from itemweave.operators.ordering import rank_by
from itemweave.session import cut, saved

BUCKETS = 10_000
#: Words that a worker's dictionary holds; beyond that it starts afresh.
KNOWN_WORDS = 500_000
#: Bytes of text that are read together; a longer text is read alone.
BYTES_TOGETHER = 1 << 22
_DELIMITER = 0x20


def _byte_classes() -> bytes:
    """For each byte: itself in a word, with A-Z in lower case, or the delimiter."""
    inside = {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
    return bytes(b if b in inside else b | 0x20 if chr(b).isupper() else _DELIMITER for b in range(0x80)) + bytes(range(0x80, 0x100))


def _shift_tables(steps: int) -> np.ndarray:
    """Tables that move a checksum over 1, 2, 4, ... following bytes, one lookup for each of its bytes."""
    single = np.array([zlib.crc32(b"\0", b) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    values = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    tables = [(values >> 8) ^ single[values & 255]]
    for _ in range(steps - 1):
        tables.append(_look_up(tables[-1], tables[-1]))
    return np.stack(tables)


def _look_up(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    parts = (tables[k][(sums >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4))
    return np.bitwise_xor.reduce(list(parts))


class WordScanner:
    """Finds the words of texts, with the CRC-32 and the length of their bytes."""

    def __init__(self) -> None:
        self.classes, self.shifts = _byte_classes(), _shift_tables(32)
        self.start_afresh()

    def start_afresh(self) -> None:
        self.known: dict[str, int] = {}
        self.sums, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.automaton, self.held = ahocorasick.Automaton(ahocorasick.STORE_INTS), 0

    def _learn(self, words: list[str]) -> np.ndarray:
        """Numbers of words in the dictionary, new ones included."""
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        data = [w.encode("latin-1") for w in new]
        self.sums = np.append(self.sums, np.array([zlib.crc32(d) for d in data], dtype=np.uint32))
        self.sizes = np.append(self.sizes, np.array([len(d) for d in data], dtype=np.int64))
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def _grow_automaton(self) -> None:
        """Take new words into the automaton once there are enough of them to pay for building it."""
        if len(self.known) > KNOWN_WORDS:
            self.start_afresh()
        elif len(self.known) > 1.2 * self.held:
            for word, number in list(self.known.items())[self.held :]:
                self.automaton.add_word(f" {word} ", number)
            self.automaton.make_automaton()
            self.held = len(self.known)

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's number, checksum and length in bytes of each word, in order."""
        self._grow_automaton()
        # Every byte is one character, so that lengths and places count bytes.
        joined = (b" " + b"  ".join(texts) + b" ").translate(self.classes).decode("latin-1")
        first = np.cumsum([0, *(len(t) + 2 for t in texts)])
        found = np.zeros((0, 2), dtype=np.int64)
        if self.held:
            found = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), dtype=np.int64).reshape(-1, 2)
        ends, words = found[:, 0], found[:, 1]  # an end is the place of the delimiter after the word
        # Words that the automaton lacks lie between the end of a match and the start of the next.
        after = np.concatenate([[0], ends])
        before = np.concatenate([ends - self.sizes[words] - 1, [len(joined) - 1]])
        gaps = np.flatnonzero(before > after)
        places, others = [], []
        for a, b in zip(after[gaps].tolist(), before[gaps].tolist()):
            if part := joined[a:b].split(" "):
                at = a
                for word in part:
                    at += len(word)
                    if word:
                        places.append(at)
                        others.append(word)
                    at += 1
        if others:
            ends = np.concatenate([ends, places])
            words = np.concatenate([words, self._learn(others)])
            order = np.argsort(ends, kind="stable")
            ends, words = ends[order], words[order]
        return np.searchsorted(first, ends, side="right") - 1, self.sums[words], self.sizes[words]

    def runs(self, texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Text's number and checksum of all runs of one word, of two words joined by a space, and so on."""
        owner, sums, sizes = self.scan(texts)
        run = sums
        space = np.uint32(zlib.crc32(b" "))
        for k in range(longest):
            if k:
                spaced = self._moved(run[:-1], np.ones(len(run[:-1]), np.int64)) ^ space
                run = self._moved(spaced, sizes[k:]) ^ sums[k:]
            inside = owner[: len(run)] == owner[k:]
            yield owner[k:][inside], run[inside]

    def _moved(self, sums: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Checksums as they count when ``distance`` more bytes follow."""
        for bit in range(int(distance.max(initial=0)).bit_length()):
            sums = np.where(distance >> bit & 1, _look_up(self.shifts[bit], sums), sums)
        return sums


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of batches with the bytes of their texts, of bounded size unless one text is larger."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
        upto = np.cumsum([len(t) for t in texts]) // BYTES_TOGETHER
        starts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(texts)]
        for a, b in zip(starts, starts[1:]):
            if b > a:
                yield batch.slice(a, b - a), texts[a:b]


def _scanner() -> WordScanner:
    return per_process("word scanner", WordScanner)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``bucket, n``: how many runs of 1 to ``longest`` words of the column ``text`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for _, part in _parts(batches):
            for _, sums in _scanner().runs(part, longest):
                counts += np.bincount(sums % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """Gain of every bucket in thousandths: above 0 where the target has more of it than the documents."""
    sides = bucket_counts(documents, longest, buckets).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t")).unionByName(
        bucket_counts(target, longest, buckets).select("bucket", F.lit(0).alias("s"), F.col("n").alias("t"))
    )
    both = sides.unionByName(documents.sparkSession.range(buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t")))
    counted = cut(both.groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")))
    all_s, all_t = counted.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1) * F.lit(all_s + buckets) / ((F.col("s") + 1) * F.lit(all_t + buckets))
    # One number for each bucket, however many documents there are.
    return [r[0] for r in counted.orderBy("bucket").select(F.floor(F.log(ratio) * 1000)).collect()]


def with_weights(documents: DataFrame, gains: list[int], longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of a document's runs of words."""
    shared = documents.sparkSession.sparkContext.broadcast(np.array(gains, dtype=np.int64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch, texts in _parts(batches):
            size = len(texts)
            words, features, total = None, np.zeros(size, np.int64), np.zeros(size, np.int64)
            for owner, sums in _scanner().runs(texts, longest):
                counts = np.bincount(owner, minlength=size)
                words = counts if words is None else words
                features += counts
                # Sums of whole numbers this small are exact as doubles.
                total += np.bincount(owner, weights=known[sums % len(known)], minlength=size).astype(np.int64)
            weight = total // np.maximum(features, 1)
            columns = [batch.column("doc_id"), *map(pa.array, (words, features, weight))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(key: Column) -> Column:
    """Standard Gumbel noise in thousandths, drawn from a hash of ``key``."""
    drawn = F.conv(F.left(F.sha2(key.cast("binary"), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))) * -1000)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
    buckets: int = BUCKETS, seed: int = 2024,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``; ``rank`` is set for the documents drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, by
    falling score and then by id.  ``documents`` has ``doc_id, text``, ``target``
    ``text``.  Null and empty texts have no features and weight 0, and are not
    drawn unless ``least_words`` is 0.  Repeated rows are documents of their own.
    """
    weighed = with_weights(documents, bucket_gains(documents, target, longest, buckets), longest)
    noise = gumbel_noise(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    scored = cut(weighed.withColumn("score", F.col("weight") + noise))
    columns = ["doc_id", "n_features", "weight", "score"]
    enough = F.col("n_words") >= least_words
    ranked = rank_by(scored.filter(enough).select(*columns), [F.desc("score"), "doc_id"], "rank")
    drawn = scored.filter(enough).count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.filter(~enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    )


@saved
def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents, by their likeness to the benchmark texts."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
