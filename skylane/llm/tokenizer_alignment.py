"""Which tokens of two tokenizers stand for the same end of a text, counted over all texts.

Both tokenizers cut the same bytes. Where a token of A and one of B end together, a group ends, and
its last two tokens are linked. Most groups hold one token each with the same bytes, which is what
a map from A's ids to B's says beforehand. Such links are counted in a vector as long as A's
vocabulary. Only the links of other groups travel, as pairs of ids with their number per text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from skylane.llm.texts import map_texts
from skylane.llm.tokens import byte_vocabulary, encoder
from skylane.session import cut_lineage


def piece_bytes(pieces: SentencePieceProcessor) -> list[bytes]:
    """Bytes of each piece: its characters with U+2581 as a space, or the one byte it names."""
    def of(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    return [of(i) for i in range(pieces.get_piece_size())]


class TokenizerPair:
    """A byte-level tokenizer A, a piece tokenizer B, and the map from A's ids to B's of the same bytes."""

    def __init__(self, byte_level: str, pieces: str):
        vocabulary = byte_vocabulary(byte_level)
        self.encode = encoder(byte_level)
        self.pieces = SentencePieceProcessor(model_file=pieces)
        self.a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a[i] = token
        self.b = piece_bytes(self.pieces)
        same = {token: i for i, token in reversed([*enumerate(self.b)])}
        self.counterpart = np.array([same.get(token, -1) for token in self.a])
        self.lengths = [np.array([*map(len, tokens)]) for tokens in (self.a, self.b)]
        # How an id is written in a text's groups: before "," or "|" or ";".
        most = max(len(self.a), len(self.b))
        self.written = [f"{i}{after}" for after in ",|;" for i in range(most)]

    def _tokens(self, text: str, b: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both; none if there is no text or either doesn't give back its bytes."""
        a, whole = self.encode.ids(" " + text), b" " + text.encode("utf-8", "surrogatepass")
        same = text and b"".join(map(self.a.__getitem__, a.tolist())) == whole == b"".join(map(self.b.__getitem__, b))
        return (a.astype(np.int64), np.array(b, np.int64)) if same else (np.zeros(0, np.int64),) * 2

    def __call__(self, texts: list[str]) -> list[Sequence]:
        """Per text: tokens of A, of B, groups, their digest, A's ids in alike groups, other pairs, and their numbers."""
        found = [self._tokens(t, b) for t, b in zip(texts, self.pieces.encode(texts, num_threads=1), strict=True)]
        a, b = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        n_a, n_b = (np.array([len(f[i]) for f in found]) for i in (0, 1))
        # Texts end together in both, so all of them can be laid end to end.
        _, last_a, last_b = np.intersect1d(
            np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b]), assume_unique=True, return_indices=True
        )
        in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        bounds = np.r_[0, np.searchsorted(last_a, np.cumsum(n_a))]
        groups = np.diff(bounds)
        # Tokens in the order they are written: a group's of A, then its of B.
        order = np.zeros(len(a) + len(b), np.int64)
        most = len(self.written) // 3
        at_a = np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)
        at_b = np.arange(len(b)) + np.repeat(last_a + 1, in_b)
        order[at_a], order[at_b] = a, b
        order[at_a[last_a]] += most
        order[at_b[last_b]] += 2 * most
        ends = np.cumsum(n_a + n_b)
        digests = [self._digest(order[e - n : e]) for e, n in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]

        left, right = a[last_a], b[last_b]
        alike = (in_a == 1) & (in_b == 1) & (self.counterpart[left] == right)
        text = np.repeat(np.arange(len(texts)), groups)
        kind = np.min_scalar_type(len(self.a)).newbyteorder("<")
        same = np.split(left[alike].astype(kind), np.cumsum(np.bincount(text[alike], minlength=len(texts)))[:-1])
        codes = len(self.a) * len(self.b)
        other, times = np.unique((text * codes + left * len(self.b) + right)[~alike], return_counts=True)
        cuts = np.searchsorted(other, codes * np.arange(1, len(texts)))
        return [n_a, n_b, groups, digests, [s.tobytes() for s in same], np.split(other % codes, cuts), np.split(times, cuts)]

    def _digest(self, tokens: np.ndarray) -> str:
        written = "".join(map(self.written.__getitem__, tokens.tolist()))
        return hashlib.sha256(written[:-1].encode()).hexdigest() if written else ""


@lru_cache(maxsize=1)
def tokenizer_pair(byte_level: str, pieces: str) -> TokenizerPair:
    """The pair of tokenizers, kept by a Python worker from task to task."""
    return TokenizerPair(byte_level, pieces)


def _count_alike(byte_level: str, pieces: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts links of alike groups in a vector over A's vocabulary, once per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(byte_level, pieces)
        kind, counts = np.min_scalar_type(len(pair.a)).newbyteorder("<"), np.zeros(len(pair.a), np.int64)
        for batch in batches:
            for ids in batch.column(0).to_pylist():
                counts += np.bincount(np.frombuffer(ids, kind), minlength=len(counts))
        seen = np.flatnonzero(counts)
        links = seen * len(pair.b) + pair.counterpart[seen]
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts[seen])], names=["link", "n"])

    return run


def aligned_tokens(
    docs: DataFrame, keep: Sequence[str], byte_level: str, pieces: str, text_col: str = "text",
) -> DataFrame:
    """Columns ``keep`` of every row, and how the tokens of two tokenizers line up in its whole text.

    ``byte_level`` is the vocabulary file of A, which reads a space before the text, and ``pieces``
    the model file of B, which adds that space itself. Strings of special tokens are plain text.

    - n_a, n_b: tokens of each; n_groups: parts into which places cut them where both end
    - n_links: pairs of tokens that end together
    - count_sum: over the links, how many links of all texts join the same two ids
    - n_best: links whose count no other partner of the same id of B exceeds
    - groups_sha256: digest of the groups as ``a1,a2|b1;a3|b2,b3``, in lower-case hexadecimal digits

    A null or empty text, and one whose bytes either tokenizer doesn't give back, has no tokens: its
    numbers are 0 and its digest is empty. Equal rows are counted each, and an empty table gives an
    empty result. Other columns of ``docs`` are not looked at.
    """
    fields = [
        ("n_a", "bigint"), ("n_b", "bigint"), ("n_groups", "bigint"), ("groups_sha256", "string"), ("alike", "binary"),
        ("links", "array<bigint>"), ("times", "array<bigint>"),
    ]
    rows = docs.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("uid"), F.col(text_col).alias("text"))
    # Stored, so that row numbers stay the same and no text is encoded twice.
    texts = cut_lineage(map_texts(rows, "text", ["row", "uid"], fields, lambda: tokenizer_pair(byte_level, pieces)))

    alike = texts.select("alike").mapInArrow(_count_alike(byte_level, pieces), "link bigint, n bigint")
    others = texts.select("uid", F.explode(F.arrays_zip("links", "times")).alias("of")).select("uid", "of.links", "of.times")
    counts = alike.groupBy("link").agg(F.sum("n").alias("n"), F.lit(True).alias("alike")).unionByName(
        others.groupBy(F.col("links").alias("link")).agg(F.sum("times").alias("n"), F.lit(False).alias("alike"))
    )
    size_b = len(tokenizer_pair(byte_level, pieces).b)
    counts = cut_lineage(counts.withColumn("b", F.col("link") % size_b))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    ranked = cut_lineage(counts.join(most, "b").select("link", "n", "alike", (F.col("n") == F.col("most")).alias("best")))

    # At most one row per id of A.
    known = ranked.where("alike").select("link", "n", "best").toPandas()
    count, best = (np.zeros(len(tokenizer_pair(byte_level, pieces).a), np.int64) for _ in range(2))
    at = known["link"].to_numpy(np.int64) // size_b
    count[at], best[at] = known["n"], known["best"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.min_scalar_type(len(count)).newbyteorder("<")
        for batch in batches:
            ids = [np.frombuffer(b, kind) for b in batch.column(1).to_pylist()]
            sums = [pa.array([int(of[i].sum()) for i in ids], pa.int64()) for of in (count, best)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums], names=["uid", "count_sum", "n_best"])

    sums = texts.select("uid", "alike").mapInArrow(look_up, "uid bigint, count_sum bigint, n_best bigint")
    pairs = others.join(ranked.where("not alike"), F.col("links") == F.col("link")).groupBy("uid").agg(
        F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    )
    totals = sums.unionByName(pairs).groupBy("uid").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return texts.join(totals, "uid").select(
        "row.*", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
