"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

The vocabulary is a JSON file of the ``tokenizers`` library: BPE with a word-end
suffix over byte characters.  A word starts as one symbol for each byte, held in
a doubly linked list.  A priority queue gives the neighbours with the lowest
merge rank, entries that an earlier merge has made stale are skipped, and the
rest are joined until no known pair is left.  Decoding puts the vocabulary's
strings of the ids together again.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemweave.llm.common import per_process, table

VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker remembers; beyond that it forgets rare ones.
REMEMBERED_WORDS = 200_000
#: Rows that leave a task together, so long texts don't pile up in memory.
ROWS_TOGETHER = 200
#: Characters of the longest word that is merged side by side with others.
SHORT_WORD = 24
#: Words of about one length that are merged side by side; their arrays stay in a processor's cache.
WORDS_TOGETHER = 4096
_BITS = 20
_LOW = (1 << _BITS) - 1
_NONE = np.int64(1 << 62)
# White space for str.split() but not for the vocabulary's split pattern.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take, in
    order, the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class _Numbers(dict):
    """Numbers of words, given on first use and noted in ``new``."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        number = self[word] = len(self)
        return number


class Encoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers.

    Every word met has a number.  The ids of word ``k`` are the ``sizes[k]`` ones
    of ``word_ids`` from ``starts[k]`` on, and a text's are those of its words.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = dict(zip(ids.values(), ids)) | {i: s for s, i in self.special.items()}
        suffix = model["end_of_word_suffix"] or ""
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + suffix] for c in characters]
        #: Rank and resulting id of each pair of ids that may be joined.
        self.pairs = {
            ids[a] << _BITS | ids[b]: rank << _BITS | ids[a + b] for rank, (a, b) in enumerate(model["merges"])
        }
        parts = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pattern = regex.compile(parts[0]["pattern"]["Regex"])
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")
        self.sorted_pairs: tuple[np.ndarray, np.ndarray] | None = None
        # A special token can't be confused with a word, which has no space.
        self.numbers = _Numbers()
        self.numbers |= {f" {token}": number for number, token in enumerate(self.special)}
        self.starts, self.sizes = np.arange(len(self.special)), np.ones(len(self.special), np.int64)
        self.uses = np.full(len(self.special), 1 << 60)
        self.word_ids = np.array([*self.special.values()], "<u4")
        self.fresh_ids: list[np.ndarray] = []
        self.held = len(self.word_ids)

    def _forget_rare(self) -> None:
        """Keep the words that are used most, at most half as many as may be remembered."""
        most = REMEMBERED_WORDS // 2
        least = max(1, np.partition(self.uses, -most)[-most])
        kept = np.flatnonzero(self.uses > least)
        words = list(self.numbers)
        self.word_ids, self.sizes, self.uses = self._ids_of(kept), self.sizes[kept], self.uses[kept]
        self.starts, self.held = np.cumsum(self.sizes) - self.sizes, len(self.word_ids)
        self.numbers = _Numbers()
        self.numbers |= {words[k]: number for number, k in enumerate(kept.tolist())}

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; a null text has none."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """As :meth:`encode` for each text, with the words that are new to them merged side by side."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget_rare()
        words = [self._words(t) if t else [] for t in texts]
        number = self.numbers.__getitem__
        found = [np.fromiter(map(number, w), np.int64, len(w)) for w in words]
        self._learn()
        self._join_fresh()
        self.uses += np.bincount(np.concatenate([*found, np.zeros(0, np.int64)]), minlength=len(self.uses))
        return [self._ids_of(numbers) for numbers in found]

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings of the ids, with a space between two of them."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))

    def _words(self, text: str) -> list[str]:
        """What stands between white space, with a space before special tokens."""
        words, start = [], 0
        for match in self.special_pattern.finditer(text):
            words += [*self._plain_words(text[start : match.start()]), f" {match[0]}"]
            start = match.end()
        return words + self._plain_words(text[start:]) if start else self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        text = _plain(text)
        return self.pattern.findall(text) if _SEPARATORS.search(text) else text.split()

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.word_ids[places]

    def _learn(self) -> None:
        """Find the ids of all words that got a number since the last time."""
        first, new = len(self.sizes), self.numbers.new
        short, long, joined, parts, counts = [], [], [], [], []
        for number, word in enumerate(new, first):  # parts of words are added on the way
            if word.isalpha() or len(found := self.pattern.findall(word)) == 1:
                (short if len(word) <= SHORT_WORD else long).append(number)
            else:
                # What stands between white space may be several words of the vocabulary's pattern.
                joined.append(number)
                parts += map(self.numbers.__getitem__, found)
                counts.append(len(found))
        more = np.zeros(len(new), np.int64)
        self.starts, self.sizes, self.uses = (np.append(known, more) for known in (self.starts, self.sizes, self.uses))
        data = [new[number - first].encode("utf-8", "replace") for number in short]
        by_length = np.argsort([len(d) for d in data], kind="stable")
        for k in range(0, len(data), WORDS_TOGETHER):
            some = by_length[k : k + WORDS_TOGETHER]
            self._store(np.array(short)[some], *self._merge_side_by_side([data[i] for i in some]))
        for number in long:
            ids = self._merge_one(new[number - first].encode("utf-8", "replace"))
            self._store(np.array([number]), np.array(ids), np.array([len(ids)]))
        self._join_fresh()
        if joined:
            ends = np.cumsum(counts)
            upto = np.append(0, np.cumsum(self.sizes[parts]))
            self._store(np.array(joined), self._ids_of(np.array(parts)), upto[ends] - upto[ends - counts])
        self.numbers.new = []

    def _join_fresh(self) -> None:
        self.word_ids = np.concatenate([self.word_ids, *self.fresh_ids])
        self.fresh_ids = []

    def _store(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Note the ids of words, ``sizes`` of them for each; they join ``word_ids`` later."""
        self.starts[numbers] = self.held + np.cumsum(sizes) - sizes
        self.sizes[numbers] = sizes
        self.held += len(ids)
        self.fresh_ids.append(ids.astype("<u4"))

    def _merge_one(self, data: bytes) -> list[int]:
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        return self._merge(symbols)

    def _merge(self, symbols: list[int]) -> list[int]:
        pairs, end = self.pairs, len(symbols)
        after = list(range(1, end + 1))
        before = list(range(-1, end - 1))
        queue = []
        for i in range(end - 1):
            if (found := pairs.get(symbols[i] << _BITS | symbols[i + 1])) is not None:
                queue.append((found >> _BITS, i, found & _LOW))
        heapq.heapify(queue)
        while queue:
            rank, i, joined = heapq.heappop(queue)
            j = after[i]
            # Stale: one of the two symbols has been merged since this entry was made.
            if symbols[i] < 0 or j >= end or pairs.get(symbols[i] << _BITS | symbols[j]) != rank << _BITS | joined:
                continue
            symbols[i], symbols[j] = joined, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (found := pairs.get(joined << _BITS | symbols[k])) is not None:
                    heapq.heappush(queue, (found >> _BITS, i, found & _LOW))
            if (h := before[i]) >= 0 and (found := pairs.get(symbols[h] << _BITS | joined)) is not None:
                heapq.heappush(queue, (found >> _BITS, h, found & _LOW))
        return [s for s in symbols if s >= 0]


    def _merge_side_by_side(self, data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words, one after the other, and how many each has; one pair of each is merged at a time.

        Row ``r`` of each array is a word's linked list of symbols, with an empty
        place at its end; ``found`` is what ``pairs`` has for each symbol and the next.
        """
        width = max(map(len, data)) + 1
        lengths = np.array([len(d) for d in data])
        flat = np.frombuffer(b"".join(d.ljust(width, b"\0") for d in data), dtype=np.uint8).reshape(-1, width)
        places, rows = np.arange(width), np.arange(len(data))
        symbols = np.array(self.inner)[flat]
        symbols[rows, lengths - 1] = np.array(self.last)[flat[rows, lengths - 1]]
        symbols[places >= lengths[:, None]] = -1
        after = np.minimum(places + 1, width - 1) + np.zeros_like(symbols)
        before = np.maximum(places - 1, 0) + np.zeros_like(symbols)
        found = np.full(symbols.shape, _NONE)
        found[:, :-1] = self._look_up(symbols[:, :-1], symbols[:, 1:])
        while len(rows):
            i = found[rows].argmin(axis=1)
            best = found[rows, i]
            more = best < _NONE
            rows, i, joined = rows[more], i[more], best[more] & _LOW
            j = after[rows, i]
            k = after[rows, j]
            symbols[rows, i], symbols[rows, j] = joined, -1
            after[rows, i], before[rows, k], found[rows, j] = k, i, _NONE
            found[rows, i] = self._look_up(joined, symbols[rows, k])
            inner = i > 0
            r, i = rows[inner], i[inner]
            h = before[r, i]
            found[r, h] = self._look_up(symbols[r, h], joined[inner])
        kept = symbols >= 0
        return symbols[kept], kept.sum(axis=1)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What ``pairs`` has for each pair, or ``_NONE`` for those that don't join."""
        if self.sorted_pairs is None:
            keys = np.array(sorted(self.pairs))
            self.sorted_pairs = keys, np.array([self.pairs[k] for k in keys.tolist()])
        keys, found = self.sorted_pairs
        pair = left << _BITS | right
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where((keys[at] == pair) & (right >= 0), found[at], _NONE)


def _plain(text: str) -> str:
    """A text in composed lower case; sigma has one form, wherever it stands in a word."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file's text, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def worker_encoder(vocabulary: str) -> Encoder:
    """The worker's own encoder, which keeps the words it has seen between tasks."""
    return per_process(("bpe", sha256(vocabulary.encode()).digest()), lambda: Encoder(vocabulary))


def with_tokens(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` (binary, see :class:`Encoder`) and ``decoded`` to every row.

    Whole texts are encoded; null and empty ones have no ids and decode to the
    empty string.  Input columns of those names are replaced, all others stay.
    """
    rows = documents.drop("token_ids", "decoded")
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                ids = encoder.encode_all(part.column("text").to_pylist())
                decoded = [encoder.decode(i) for i in ids]
                added = [pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *added], names=[*part.schema.names, "token_ids", "decoded"]
                )

    added = [T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())]
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_tokens(documents, read_vocabulary()).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
