"""Packing documents into token sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Pieces
are placed best fit first, longest first.  A local search then works on the
sequences that still have room: it moves pieces from the emptiest of them, or
exchanges one for one, two for one or one for two, always towards the fuller
sequence, which raises the sum of squared fills, until the emptiest is gone.

Pieces are packed in groups of bounded size.  What ends up in sequences with
room is packed again in fewer groups, so groups waste next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itemweave.llm.bpe import read_vocabulary, worker_encoder
from itemweave.llm.common import table
from itemweave.session import cut, saved

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Texts that are encoded together; no more of a batch are unpacked at a time.
TEXTS_TOGETHER = 250
#: Pieces that one task packs together.
GROUP_PIECES = 50_000
#: Sequences that may resist being emptied before the search ends.
STUCK_SEQUENCES = 3


def best_fit(lengths: np.ndarray, room: int) -> list[list[int]]:
    """Place pieces, longest first, each into the sequence that it fills most."""
    bins: list[list[int]] = []
    by_free: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0  # bit f is set while a sequence with f free tokens exists
    for piece in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[piece])
        if fitting := some >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            number = by_free[free].pop()
            if not by_free[free]:
                some ^= 1 << free
            bins[number].append(piece)
        else:
            free, number = room, len(bins)
            bins.append([piece])
        by_free[free - size].append(number)
        some |= 1 << free - size
    return bins


def _exchange(giver: dict[int, list[int]], taker: dict[int, list[int]], free: int) -> bool:
    """Make the exchange that brings the taker most tokens, at most ``free``.

    Both sides hold their pieces by length; few lengths differ within a sequence.
    """
    out, back = np.array(sorted(giver)), np.array([0, *sorted(taker)])
    best: tuple[int, tuple[int, ...], tuple[int, ...]] = (0, (), ())

    def offer(gains: np.ndarray, given, returned) -> None:
        nonlocal best
        allowed = np.where(gains <= free, gains, 0)
        at = np.unravel_index(int(allowed.argmax()), allowed.shape)
        if allowed[at] > best[0]:
            best = (int(allowed[at]), given(at), returned(at))

    # One piece, for none or one.
    offer(out[:, None] - back, lambda a: (out[a[0]],), lambda a: (back[a[1]],))
    if best[0] < free:
        twice = np.array([len(giver[s]) > 1 for s in out])
        pairs = [(i, k) for i in range(len(out)) for k in range(i, len(out)) if i < k or twice[i]]
        if pairs:
            i, k = np.array(pairs).T
            offer((out[i] + out[k])[:, None] - back, lambda a: (out[i[a[0]]], out[k[a[0]]]), lambda a: (back[a[1]],))
    if best[0] < free and len(back) > 1:
        own = back[1:]
        pairs = [(i, k) for i in range(len(own)) for k in range(i, len(own)) if i < k or len(taker[own[i]]) > 1]
        if pairs:
            i, k = np.array(pairs).T
            offer(out[:, None] - (own[i] + own[k]), lambda a: (out[a[0]],), lambda a: (own[i[a[1]]], own[k[a[1]]]))
    gain, given, returned = best
    moved = [(int(s), _take(giver, int(s))) for s in given]
    for size in returned:
        if size:
            giver.setdefault(int(size), []).append(_take(taker, int(size)))
    for size, piece in moved:
        taker.setdefault(size, []).append(piece)
    return gain > 0


def _take(pieces: dict[int, list[int]], size: int) -> int:
    piece = pieces[size].pop()
    if not pieces[size]:
        del pieces[size]
    return piece


def empty_bins(bins: list[list[int]], lengths: np.ndarray, room: int) -> list[list[int]]:
    """Empty sequences by exchanges, from the emptiest on, until a few in turn can't be emptied."""
    fills = [int(lengths[b].sum()) for b in bins]
    done = [b for b, fill in zip(bins, fills) if fill == room]
    partly = sorted(((fill, b) for b, fill in zip(bins, fills) if fill < room), reverse=True)
    held = []
    for fill, pieces in partly:
        by_length: dict[int, list[int]] = {}
        for piece in pieces:
            by_length.setdefault(int(lengths[piece]), []).append(piece)
        held.append([fill, by_length])
    stuck: list[list] = []
    while len(held) > 1 and len(stuck) < STUCK_SEQUENCES:
        giver = held.pop()
        takers = held + stuck
        if sum(room - fill for fill, _ in takers) < giver[0]:
            held.append(giver)
            break  # the others have no room for it
        # An exchange changes both sides, so others may fit afterwards.
        while giver[0] and any([_fill_up(giver, taker, room) for taker in takers]):
            pass
        if giver[0]:
            stuck.append(giver)
        held.sort(key=lambda x: -x[0])
    return done + [[p for same in pieces.values() for p in same] for _, pieces in held + stuck]


def _fill_up(giver: list, taker: list, room: int) -> bool:
    """Make exchanges between two sequences as long as they bring the taker tokens."""
    total = giver[0] + taker[0]
    before = taker[0]
    while giver[0] and taker[0] < room and _exchange(giver[1], taker[1], room - taker[0]):
        taker[0] = sum(size * len(pieces) for size, pieces in taker[1].items())
        giver[0] = total - taker[0]
    return taker[0] > before


def pack_lengths(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset in it of each piece of 1 to ``room`` tokens."""
    number, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for k, pieces in enumerate(empty_bins(best_fit(lengths, room), lengths, room)):
        number[pieces] = k
        offset[pieces] = np.cumsum(lengths[pieces]) - lengths[pieces]
    return number, offset


def token_pieces(documents: DataFrame, vocabulary: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids and the end-of-document id, so null and empty texts
    have one token.  Repeated rows are documents of their own.
    """
    rows = documents.select("doc_id", "text")
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(shared.value), np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_TOGETHER):
                some = batch.slice(first, TEXTS_TOGETHER)
                found = []
                for row, ids in enumerate(encoder.encode_all(some.column("text").to_pylist())):
                    ids = np.append(ids, end)
                    for piece, start in enumerate(range(0, len(ids), room)):
                        part = ids[start : start + room]
                        found.append((row, piece, start, len(part), zlib.crc32(part)))
                row, piece, *others = np.array(found, np.int64).T
                columns = [some.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, others)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    added = [T.StructField("piece", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))]
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], *added]))


#: How far a sequence is filled; a group's emptiest ones are packed again with those of other groups.
FULL, PARTLY, EMPTIEST = 0, 1, 2


def _group_packer(room: int, turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        number, offset = pack_lengths(frame["length"].to_numpy(), room)
        fill = np.bincount(number, weights=frame["length"])
        rest = np.where(fill == room, FULL, np.where(fill == fill.min(), EMPTIEST, PARTLY))
        first = turn << 56 | int(frame["_group"].iloc[0]) << 24
        return frame.drop(columns="_group").assign(sequence_id=first + number, offset=offset, _state=rest[number])

    return run


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``room``.

    Every piece is placed, and a sequence has no gap before or between pieces.
    Input columns named like the added ones are replaced.
    """
    left = cut(pieces.drop("sequence_id", "offset"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in left.schema.fields)
    placed, n_left, turn = None, left.count(), 0
    while True:
        groups = max(1, -(-n_left // group_pieces))
        # Dealt by chance, each group has pieces of all lengths.
        dealt = left.withColumn("_group", F.floor(F.rand(turn) * groups).cast("long"))
        packed = cut(
            dealt.groupBy("_group").applyInPandas(
                _group_packer(room, turn), f"{fields}, sequence_id long, offset long, _state int"
            )
        )
        # Pieces of sequences with room are packed again, in fewer groups.  Once that would
        # join few of them, only each group's emptiest sequence is worth another turn.
        state = F.col("_state")
        n_open, n_emptiest = packed.agg(F.count_if(state > FULL), F.count_if(state == EMPTIEST)).first()
        n_again, full_enough = (n_open, FULL) if n_open <= 0.8 * n_left else (n_emptiest, PARTLY)
        final = groups == 1 or not 0 < n_again <= 0.8 * n_left
        kept = (packed if final else packed.filter(state <= full_enough)).drop("_state")
        placed = kept if placed is None else placed.unionByName(kept)
        if final:
            return placed
        left, n_left, turn = packed.filter(state > full_enough).drop("_state", "sequence_id", "offset"), n_again, turn + 1


@saved
def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row for each piece."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack(token_pieces(documents, read_vocabulary()))
