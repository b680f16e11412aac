"""Pack tokenised documents into few sequences of fixed capacity.

Documents are tokenised where they are read. Only the pieces' lengths travel: they are dealt
evenly to groups of bounded size, and each group is packed on its own. A best-fit packing is
improved by local search: pieces are moved, exchanged one for one or two for one, from the
emptiest sequence to fuller ones, each step raising the sum of squared fills, until sequences
become empty and can be dropped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.texts import slices
from skylane.llm.tokens import encoder


#: Bytes that a document takes up in a group at least.
ROW_BYTES = 64


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document: full ones behind a first one that may be shorter."""
    first = length % capacity or capacity
    return [(0, min(first, length)), *[(s, capacity) for s in range(first, length, capacity)]]


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
    end_id: int = 0, with_ids: bool = False,
) -> DataFrame:
    """(id, piece, start, length, ids_crc32[, ids]) for the pieces of every document.

    A document is its text's token ids followed by ``end_id``; a null or empty text is ``end_id``
    alone. Only documents above ``capacity`` are cut. ``ids`` holds little-endian unsigned 32-bit ids.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    schema = f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        for part in slices(batches, 1):
            row, piece, start, length, ids = [], [], [], [], []
            for i, whole in enumerate(encode([t or "" for t in part.column(1).to_pylist()])):
                whole += end
                for k, (s, n) in enumerate(cut_points(len(whole) // 4, capacity)):
                    row.append(i)
                    piece.append(k)
                    start.append(s)
                    length.append(n)
                    ids.append(whole[4 * s : 4 * (s + n)])
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array([zlib.crc32(b) for b in ids], pa.int64()),
                *[pa.array(ids, pa.binary())] * with_ids,
            ], names=names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i] = b
        by_room[room - size].append(b)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search that empties bins; returns the new bin of each item.

    The emptiest bin gives: a whole item, an item for a shorter one, or two items for one. The
    receiver must end up with more than the giver had, so the sum of squared fills rises with
    every step and the search ends. It also ends when no packing can have fewer bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64) if len(bins) else np.zeros(0, np.int64)
    needed = -(-int(lengths.sum()) // capacity)
    open_bins = int(np.count_nonzero(fill))

    def step(giver: int) -> bool:
        own = np.flatnonzero(bins == giver)
        room = capacity - fill
        room[giver] = -1
        room[fill == 0] = -1
        for x in own[np.argsort(-lengths[own], kind="stable")]:
            gets = np.flatnonzero((room >= lengths[x]) & (fill + lengths[x] > fill[giver]))
            if len(gets):
                to = gets[np.argmin(room[gets])]
                bins[x] = to
                fill[giver] -= lengths[x]
                fill[to] += lengths[x]
                return True
        space, had = room[bins], fill[bins]
        singles = {int(lengths[x]): (int(x),) for x in own}
        pairs = {}
        by_length = sorted(singles)
        repeated = {n for n, c in zip(*np.unique(lengths[own], return_counts=True), strict=True) if c > 1}
        for i, p in enumerate(by_length):
            for q in by_length[i if p in repeated else i + 1 :]:
                if p != q:
                    pairs.setdefault(p + q, (*singles[p], *singles[q]))
                else:
                    pairs.setdefault(p + q, tuple(own[lengths[own] == p][:2].tolist()))
        for offers in (singles, pairs):
            for total in sorted(offers, reverse=True):
                gain = total - lengths
                good = np.flatnonzero((gain > 0) & (gain <= space) & (had + gain > fill[giver]))
                if len(good):
                    y = good[np.argmax(gain[good])]
                    to, moved = bins[y], int(gain[y])
                    bins[[*offers[total]]] = to
                    bins[y] = giver
                    fill[giver] -= moved
                    fill[to] += moved
                    return True
        return False

    progress = True
    while progress and open_bins > needed:
        progress = False
        for giver in np.argsort(fill, kind="stable").tolist():
            if open_bins <= needed:
                break
            if not 0 < fill[giver] < capacity:
                continue
            while fill[giver] and step(giver):
                progress = True
            open_bins -= not fill[giver]
    return bins


def pack(pieces: DataFrame, groups: int, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the sequence that holds each and its place there.

    Adds sequence_id (any different numbers) and offset (gapless from 0). Pieces are dealt evenly,
    whatever their ids, to ``groups`` tasks, which pack their own.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [b for b in batches if b.num_rows]
        if not filled:
            return
        table = pa.Table.from_batches(filled)
        lengths = table.column("length").to_numpy().astype(np.int64)
        full = lengths == capacity
        bins = np.zeros(len(lengths), np.int64)
        bins[~full] = empty_bins(lengths[~full], best_fit(lengths[~full], capacity), capacity)
        bins[full] = len(lengths) + np.arange(int(full.sum()))
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        begins = np.maximum.accumulate(np.where(first, ends - lengths[order], 0))
        task = TaskContext.get().partitionId() << 32
        placed = table.take(pa.array(order)).append_column("sequence_id", pa.array(task + bins[order]))
        yield from placed.append_column("offset", pa.array(ends - lengths[order] - begins)).to_batches(max_chunksize=10_000)

    return pieces.repartition(groups).mapInArrow(run, schema + ", sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
    end_id: int = 0, with_ids: bool = False, group_bytes: int = 16 << 20,
) -> DataFrame:
    """Every document's pieces with their place in the packed sequences; see ``token_pieces``.

    Rows with equal or null ids are packed like any others. An empty table gives no sequences.
    Documents are packed in groups of about ``group_bytes`` of text, which bounds their tokens too: a
    token has a byte at least. Very short documents count as ROW_BYTES.
    """
    size = F.sum(F.greatest(F.coalesce(F.octet_length(text_col), F.lit(0)), F.lit(ROW_BYTES)))
    groups = 1 + (docs.agg(size).first()[0] or 0) // group_bytes
    pieces = token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id, with_ids)
    return pack(pieces, groups, capacity)
