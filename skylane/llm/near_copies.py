"""Near-duplicate texts by the bits of their shingle fingerprints.

A text's 64-bit fingerprint holds, per bit, what the majority of its shingle hashes have there.
Fingerprints that differ in few bits are linked. Links are found by joining the binary trie of
all fingerprints with itself: pairs of nodes are followed downwards together, differing bits add
up, and a pair is dropped as soon as they exceed the budget.

The top of the trie is dealt out to tasks. With a budget of k bits, two linked fingerprints agree
on at least one of any k + 1 parts of their bits. So the trie is read in k + 1 bit orders, each
starting with another part, and in one of them every linked pair lies under a common node below
that part. A node that holds too many fingerprints is divided again by its remaining bits in the
same way, which ends with small nodes because the free bits run out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylane.llm.texts import map_texts, row_key, rows_of_keys
from skylane.operators.graph import connected_components
from skylane.session import cut_lineage

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BITS = 64
#: Node pairs with at most this many fingerprint pairs are compared bit by bit at once.
LEAF_PAIRS = 4096


def fingerprint(text: str, shingle_words: int) -> int:
    """Majority bits of the hashes of all shingles of a text, as a signed 64-bit integer.

    A text with fewer words has one shingle of all its words; without words the result is 0.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(last)]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, last, 65536):
        part = np.array(hashes[at : at + 65536], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > last).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp) for every row; a null text counts as empty."""
    return map_texts(
        docs, text_col, [id_col], [("fp", "bigint")],
        lambda: lambda texts: [[fingerprint(t, shingle_words) for t in texts]],
    )


def trie_links(values: np.ndarray, budget: int) -> list[tuple[int, int]]:
    """Links that connect all of ``values`` (sorted, different, unsigned) within ``budget`` bits.

    Of the links inside one connected group, only those that join two parts of it are returned.
    """
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    stack = [(0, len(values), 0, len(values), BITS - 1, budget)]
    while stack:
        a, b, c, d, bit, left = stack.pop()
        if (b - a) * (d - c) <= LEAF_PAIRS:
            near = np.bitwise_count(values[a:b, None] ^ values[None, c:d]) <= budget
            for i, j in zip(*np.nonzero(near), strict=True):
                x, y = root(a + int(i)), root(c + int(j))
                if x != y:
                    parent[x] = y
                    links.append((a + int(i), c + int(j)))
            continue
        # The children of a node are the halves of its range that have the bit clear and set.
        half = np.uint64(1 << bit)
        m = a + int(np.count_nonzero(values[a:b] & half == 0))
        n = c + int(np.count_nonzero(values[c:d] & half == 0))
        pairs = [(a, m, c, n, left), (m, b, n, d, left), (a, m, n, d, left - 1)]
        if (a, b) != (c, d):
            pairs.append((m, b, c, n, left - 1))
        stack += [(*p[:4], bit - 1, p[4]) for p in pairs if p[4] >= 0 and p[0] < p[1] and p[2] < p[3]]
    return links


def _parts(free: int, count: int) -> list[int]:
    """The set bits of ``free`` divided into ``count`` masks of nearly equal size."""
    bits = [b for b in reversed(range(BITS)) if free >> b & 1]
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits, dtype=object), count)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _dealt(rows: DataFrame, masks: list[int], budget: int) -> DataFrame:
    """Each fingerprint once for every way to fix one more part of its free bits.

    ``masks`` are the fixed bits that occur in ``rows``; result (fp, mask, node).
    """
    finer = None
    for mask in masks:
        added = [_signed(mask | part) for part in _parts(~mask & (1 << BITS) - 1, budget + 1)]
        finer = F.when(F.col("mask") == _signed(mask), F.array(*[F.lit(m).cast("bigint") for m in added])) if finer is None \
            else finer.when(F.col("mask") == _signed(mask), F.array(*[F.lit(m).cast("bigint") for m in added]))
    return rows.select("fp", F.explode(finer).alias("mask")).withColumn("node", F.col("fp").bitwiseAND(F.col("mask")))


def fingerprint_links(values: DataFrame, budget: int, node_size: int = 8192) -> DataFrame:
    """Links (src, dst) between different fingerprints ``fp`` that connect all within ``budget`` bits.

    Only nodes with two or more fingerprints are followed. Nodes above ``node_size`` are divided
    further, down to nodes with too few free bits to hold more than that.
    """
    node_size = max(node_size, 2 << budget)  # fewer free bits than parts could not be divided
    masks, rows, small = [0], values.select("fp", F.lit(0).cast("bigint").alias("mask")), None
    while True:
        dealt = cut_lineage(_dealt(rows, masks, budget))
        sizes = dealt.groupBy("mask", "node").count().where("count > 1")
        full = sizes.where(F.col("count") > node_size).select("mask", "node")
        found = dealt.join(sizes.where(F.col("count") <= node_size).select("mask", "node"), ["mask", "node"])
        small = found if small is None else small.unionByName(found)
        masks = [m.mask % (1 << BITS) for m in full.select("mask").distinct().collect()]
        if not masks:
            break
        rows = dealt.join(full, ["mask", "node"], "left_semi").select("fp", "mask")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes in _whole_nodes(batches):
            order = np.lexsort((nodes["fp"].view(np.uint64), nodes["node"], nodes["mask"]))
            mask, node, fp = (nodes[c][order] for c in ("mask", "node", "fp"))
            starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (node[1:] != node[:-1])])
            src, dst = [], []
            for a, b in zip(starts, np.r_[starts[1:], len(fp)], strict=True):
                for i, j in trie_links(fp[a:b].view(np.uint64), budget):
                    src.append(fp[a + i])
                    dst.append(fp[a + j])
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    together = small.repartition("mask", "node").sortWithinPartitions("mask", "node")
    return together.mapInArrow(run, "src bigint, dst bigint").distinct()


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of batches sorted by (mask, node), recut so that no node is divided."""
    rest = None
    for batch in batches:
        new = {c: batch.column(c).to_numpy() for c in ("mask", "node", "fp")}
        rest = new if rest is None else {c: np.concatenate([rest[c], new[c]]) for c in new}
        last = (rest["mask"] == rest["mask"][-1]) & (rest["node"] == rest["node"][-1]) if len(rest["fp"]) else np.array([True])
        cut = int(np.argmax(last))
        if cut:
            yield {c: v[:cut] for c, v in rest.items()}
            rest = {c: v[cut:] for c, v in rest.items()}
    if rest is not None and len(rest["fp"]):
        yield rest


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, budget: int = 2,
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the smallest id that
    can be reached over links of at most ``budget`` differing bits, the row's own included; null
    ids are passed over, so it is null only where all ids of a group are. Null and empty texts
    have fingerprint 0 and are linked like any other. Rows with equal ids keep their own
    fingerprints. An empty table gives an empty result.

    Texts with the same fingerprint are one node of the link graph, so copies cost nothing there.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    groups = cut_lineage(marked.groupBy("fp").agg(F.min(id_col).alias("first")))
    parts = connected_components(fingerprint_links(groups, budget)).select(F.col("node").alias("fp"), "component")
    joined = groups.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    # Stored, so that adaptive execution can split the many rows of one fingerprint.
    named = cut_lineage(joined.join(firsts, "component").select("fp", "component_id"))
    return marked.join(named, "fp").select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, budget: int = 2,
) -> DataFrame:
    """The rows of ``docs`` that stand for their group of near copies: the smallest id of each.

    Of rows that share this id, the one with the smallest fingerprint stays.
    """
    keyed = docs.select(row_key(id_col, text_col).alias("key"), text_col)
    found = near_copies(keyed, "key", text_col, shingle_words, budget)
    return rows_of_keys(docs, found.select(F.col("component_id").alias("key")), id_col, text_col)
