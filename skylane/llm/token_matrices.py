"""Write documents as packed matrices of token ids, ready to be read as binary.

Each task packs the documents it reads, a bounded number of tokens at a time, so no text is
shuffled. Pieces go longest first into the fullest sequence with room for them; a segment tree
over the possible rooms finds it. Documents longer than a sequence are split without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from skylane.llm.sequence_packing import cut_points
from skylane.llm.texts import slices
from skylane.llm.tokens import encoder


class OpenRooms:
    """Open sequences by remaining room, in a segment tree over the rooms 0 to capacity."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.stacks: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node //= 2

    def put(self, room: int, sequence: int) -> None:
        self.stacks[room].append(sequence)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(room, sequence) with the smallest room of at least ``size``, taken out; None if there is none."""
        node = self.leaves + size
        while not self.counts[node]:
            while node % 2:  # a right child: nothing further right below its parent
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        room = node - self.leaves
        self._add(room, -1)
        return room, self.stacks[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of each sequence, in the order they were placed."""
    rooms, sequences = OpenRooms(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, at = rooms.take(lengths[i]) or (capacity, len(sequences))
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(i)
        rooms.put(room - lengths[i], at)
    return sequences


def token_matrices(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048,
    end_id: int = 50256, pool_tokens: int = 1 << 22,
) -> DataFrame:
    """One row per packed sequence, a row of the id matrix.

    - sequence_id: different for every sequence; length: tokens before the padding
    - token_ids, position_ids: ``capacity`` little-endian unsigned 32-bit numbers; positions start
      again from 0 at each segment, and padding is ``end_id`` at position 0
    - cu_seqlens: cumulative segment lengths from 0
    - doc_ids, starts: each segment's document, and its first token's place there

    A document is its token ids followed by ``end_id``; a null or empty text is ``end_id`` alone.
    Rows with equal or null ids are packed like any others, and an empty table gives no rows.
    ``pool_tokens`` bounds what a task holds before it packs.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    names = ["sequence_id", "length", "token_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"]
    types = ["bigint", "int", "binary", "binary", "array<int>", f"array<{kind}>", "array<bigint>"]
    end = end_id.to_bytes(4, "little")
    counting = np.arange(capacity, dtype="<u4").tobytes()

    def packed(pool: list[tuple], id_type: pa.DataType, first: int) -> pa.RecordBatch:
        rows = []
        for n, items in enumerate(best_fit_decreasing([len(p[2]) // 4 for p in pool], capacity), first):
            parts = [pool[i] for i in items]
            ids = b"".join(p[2] for p in parts)
            pad = capacity - len(ids) // 4
            places = b"".join(counting[: len(p[2])] for p in parts) + bytes(4 * pad)
            edges = np.cumsum([0, *(len(p[2]) // 4 for p in parts)]).tolist()
            rows.append((n, len(ids) // 4, ids + end * pad, places, edges, [p[0] for p in parts], [p[1] for p in parts]))
        given = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), given, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer), TaskContext.get().partitionId() << 32
        pool, size = [], 0
        for part in slices(batches, 1):
            encoded = encode([t or "" for t in part.column(1).to_pylist()])
            for key, whole in zip(part.column(0).to_pylist(), encoded, strict=True):
                whole += end
                pool += [(key, s, whole[4 * s : 4 * (s + n)]) for s, n in cut_points(len(whole) // 4, capacity)]
                size += len(whole) // 4
                if size >= pool_tokens:
                    yield (out := packed(pool, part.column(0).type, first))
                    pool, size, first = [], 0, first + out.num_rows
        if pool:
            yield packed(pool, part.column(0).type, first)

    return docs.select(id_col, text_col).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))


def write_token_matrices(docs: DataFrame, path: str, tokenizer: str, **options) -> None:
    """Write the sequences of ``token_matrices`` as files under ``path``, which must not exist."""
    token_matrices(docs, tokenizer, **options).write.parquet(path)
