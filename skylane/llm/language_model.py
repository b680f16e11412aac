"""Score texts with a word model learned by deleted interpolation.

The chance of a word after its predecessor mixes three estimates: how often the pair occurred
(divided by the predecessor's count), how often the word occurred, and an even spread. The
mixture depends on how often the predecessor was seen, in buckets of doubling counts. Its weights
are learned by expectation-maximisation on texts whose own words are deleted from the counts.

Every word and every pair of the corpus is counted. Documents are dealt into blocks of bounded
size, once. A block sends each of its different words and pairs once, as sorted 64-bit codes cut
into intervals. Counts are added up level by level, and the totals return in the order they were sent.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.near_copies import LOWER
from skylane.llm.texts import map_texts, slices
from skylane.session import cut_lineage

END = b""
#: Blocks, or groups of them, whose counts are added up together.
FAN_BITS = 7
FAN = 1 << FAN_BITS
#: Blocks that one task works through in a large corpus.
BLOCKS_OF_TASK = 16
MESSAGE = "group bigint, interval bigint, part bigint, codes binary, counts binary"
#: Words above this many bytes get their code from a hash function.
LONG_WORD = 64
#: An odd factor. Codes of words are odd, so those of pairs (odd times odd plus odd) are even.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Steps per doubling to which estimates are rounded while the mixture is learned, and the step for 0.
STEPS, NEVER = 2, -1000


def lowered(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").translate(LOWER)


def tokens(text: bytes) -> list[bytes]:
    """Words of a lower-case text and the end mark."""
    return [*text.split(), END]


def packed(values: np.ndarray) -> bytes:
    """Compressed 64-bit numbers, byte plane by byte plane: small ones have planes of zeros."""
    return zlib.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def scrambled(codes: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly; different ones stay different."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_codes(words: pa.BinaryArray) -> np.ndarray:
    """An odd 64-bit code for each word, from all its bytes: eight at a time, long words by a hash."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset :][: len(words) + 1].astype(np.int64)
    sizes = np.diff(ends)
    data = np.r_[np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8)]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    codes = sizes.astype(np.uint64)
    for at in range(0, LONG_WORD, 8):
        left = np.flatnonzero((sizes > at) & (sizes <= LONG_WORD))
        unused = 8 * np.maximum(0, at + 8 - sizes[left]).astype(np.uint64)
        codes[left] = scrambled(codes[left] * MIX + (eight[ends[left] + at] << unused))
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        codes[i] = xxhash.xxh64_intdigest(words[i].as_py())
    return codes | np.uint64(1)


@dataclass
class Grams:
    """The words and pairs of a block of texts. A text begins after an end mark."""

    codes: np.ndarray  # different codes, sorted
    words: np.ndarray  # place in ``codes`` of each token
    pairs: np.ndarray  # and of each token with its predecessor
    sizes: np.ndarray  # tokens of each text

    @classmethod
    def of(cls, texts: pa.Table) -> Grams:
        found, sizes = [], []
        for part in slices(texts.select(["text"]).to_batches(), 0):
            split = [tokens(zlib.decompress(text)) for text in part.column(0).to_pylist()]
            sizes += map(len, split)
            known = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
            found.append(word_codes(known.dictionary)[known.indices.to_numpy()])
        words = np.concatenate(found)
        # Each text ends with the end mark, so the token before a text's first one is an end mark too.
        codes, places = np.unique(np.concatenate([words, np.roll(words, 1) * MIX + words]), return_inverse=True)
        return cls(codes, places[: len(words)], places[len(words) :], np.array(sizes))


def cut_by_code(codes: np.ndarray, level: int) -> tuple[np.ndarray, list[slice]]:
    """Intervals of sorted ``codes`` at a level of the merge, by number, and where each lies.

    Every level divides the intervals of the one below it into FAN parts of equal width.
    """
    of = (codes >> np.uint64(max(0, 64 - FAN_BITS * level))).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
    return of[starts], [slice(a, b) for a, b in zip(starts, np.r_[starts[1:], len(of)], strict=True)]


def sent_counts(part: int, codes: np.ndarray, counts: np.ndarray, level: int) -> pa.Table:
    """Messages with the counts of one part, a block or a merged group, to its group's intervals."""
    intervals, cuts = cut_by_code(codes, level)
    return pa.table({
        "group": pa.array([part >> FAN_BITS] * len(cuts), pa.int64()), "interval": pa.array(intervals, pa.int64()),
        "part": pa.array([part] * len(cuts), pa.int64()),
        "codes": pa.array([packed(np.diff(codes[c], prepend=np.uint64(0))) for c in cuts], pa.binary()),
        "counts": pa.array([packed(counts[c]) for c in cuts], pa.binary()),
    })


@dataclass
class Merged:
    """The messages to one interval of a group of parts, added up."""

    codes: np.ndarray  # different codes, sorted
    places: list[np.ndarray]  # place in ``codes`` of the codes of each message

    @classmethod
    def of(cls, sent: pa.Table) -> Merged:
        codes = [np.cumsum(unpacked(c.as_py(), np.uint64), dtype=np.uint64) for c in sent.column("codes")]
        different, places = np.unique(np.concatenate(codes), return_inverse=True)
        return cls(different, np.split(places, np.cumsum([len(c) for c in codes])[:-1]))

    def sums(self, sent: pa.Table) -> np.ndarray:
        counts = np.concatenate([unpacked(c.as_py()) for c in sent.column("counts")])
        return np.bincount(np.concatenate(self.places), counts, len(self.codes)).astype(np.int64)

    def answers(self, sent: pa.Table, totals: np.ndarray, tokens: int, different: int) -> pa.Table:
        """The totals of each message's codes in their order; the two numbers go with the first."""
        once = [0] * (len(self.places) - 1)
        return pa.table({
            "part": sent.column("part"), "interval": sent.column("interval"),
            "totals": pa.array([packed(totals[p]) for p in self.places], pa.binary()),
            "tokens": pa.array([tokens, *once], pa.int64()), "different": pa.array([different, *once], pa.int64()),
        })


def merged_totals(sent: DataFrame, parts: int, level: int = 1) -> DataFrame:
    """Answers to all messages with the totals over all ``parts``: (part, interval, totals, tokens, different).

    FAN parts form a group, whose counts are added up interval by interval. While there are several
    groups, their sums are sent on to groups of groups, in finer intervals, and the totals come back
    the same way. So no task reads more than about a block's worth of codes from each of its FAN
    senders' shares, and the number of messages grows with that of the blocks. ``tokens`` and
    ``different`` count words; their sums over all answers are those of the corpus.
    """
    def finish(given: pa.Table) -> pa.Table:
        merged = Merged.of(given)
        totals = merged.sums(given)
        words = totals[merged.codes & np.uint64(1) == 1]
        return merged.answers(given, totals, int(words.sum()), int(np.count_nonzero(words)))

    def send_on(given: pa.Table) -> pa.Table:
        merged = Merged.of(given)
        return sent_counts(given.column("group")[0].as_py(), merged.codes, merged.sums(given), level + 1)

    def hand_down(given: pa.Table, above: pa.Table) -> pa.Table:
        above = above.sort_by("interval")
        totals = np.concatenate([unpacked(t.as_py()) for t in above.column("totals")])
        return Merged.of(given).answers(given, totals, *[sum(above.column(c).to_pylist()) for c in ("tokens", "different")])

    answer = "part bigint, interval bigint, totals binary, tokens bigint, different bigint"
    if parts <= FAN:
        return sent.groupBy("interval").applyInArrow(finish, answer)
    sent = cut_lineage(sent)
    above = merged_totals(sent.groupBy("group", "interval").applyInArrow(send_on, MESSAGE), -(-parts // FAN), level + 1)
    of = above.select(F.col("part").alias("group"), F.shiftright("interval", FAN_BITS).alias("within"), *above.columns[1:])
    return sent.groupBy("group", "interval").cogroup(of.groupBy("group", "within")).applyInArrow(hand_down, answer)


def count_grams(blocks: DataFrame, many: int) -> DataFrame:
    """Totals over the texts to learn from, for the codes of each of ``many`` blocks; see ``merged_totals``."""
    def send(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        grams = Grams.of(texts)
        learn = np.repeat(texts.column("learn").to_numpy(), grams.sizes)
        counts = np.bincount(np.r_[grams.words[learn], grams.pairs[learn]], minlength=len(grams.codes))
        return sent_counts(key[0].as_py(), grams.codes, counts, 1)

    return merged_totals(blocks.groupBy("block").applyInArrow(send, MESSAGE), many).withColumnRenamed("part", "block")


@dataclass
class Estimates:
    """Per token: its count, and its chance by pair and by word alone, with its predecessor's bucket."""

    count: np.ndarray
    pair: np.ndarray
    word: np.ndarray
    bucket: np.ndarray

    @classmethod
    def of(cls, grams: Grams, counts: pa.Table, total: int, without_own: bool = False) -> Estimates:
        """From a block's totals; ``without_own`` deletes each text's own words from them.

        After a word that was never seen, the chance by pair is that of the word alone.
        """
        every = np.concatenate([unpacked(c.as_py()) for c in counts.sort_by("interval").column("totals")])
        word, pair, size = every[grams.words], every[grams.pairs], np.int64(total)
        if without_own:
            text = np.repeat(np.arange(len(grams.sizes)) * len(grams.codes), grams.sizes)
            for seen, places in ((word, grams.words), (pair, grams.pairs)):
                _, at, own = np.unique(text + places, return_inverse=True, return_counts=True)
                seen -= np.minimum(seen, own[at])
            size = total - np.repeat(grams.sizes, grams.sizes)
        before = np.roll(word, 1)
        alone = word / np.maximum(1, size)
        return cls(word, np.where(before > 0, pair / np.maximum(1, before), alone), alone, np.log2(before + 1).astype(int))


def learn_mixture(bucket: np.ndarray, chances: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights [bucket] of (pair, word, even) by expectation-maximisation.

    ``n`` tokens had the three ``chances``, up to a common factor. Every bucket begins with one
    observation of each estimate, which unseen buckets stay with.
    """
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        mixed = weights[bucket] * chances
        total = np.ones((64, 3))
        np.add.at(total, bucket, mixed * (n / mixed.sum(axis=1))[:, None])
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def fit_mixture(blocks: DataFrame, counts: DataFrame, total: int, different: int) -> np.ndarray:
    """Mixture weights from all texts to learn from.

    The tokens' chances are rounded to steps and counted, so that a table of bounded size reaches
    Spark's driver however many tokens there are.
    """
    def count(texts: pa.Table, found: pa.Table) -> pa.Table:
        grams = Grams.of(texts)
        seen = Estimates.of(grams, found, total, without_own=True)
        with np.errstate(divide="ignore"):
            steps = [np.round(STEPS * np.log2(p * (different + 1))) for p in (seen.pair, seen.word)]
        pair, word = (np.where(np.isinf(s), NEVER, s).astype(np.int64) for s in steps)
        learn = np.repeat(texts.column("learn").to_numpy(), grams.sizes)
        rows = pa.table({"bucket": seen.bucket[learn], "pair": pair[learn], "word": word[learn]})
        return rows.group_by(["bucket", "pair", "word"]).aggregate([([], "count_all")]).rename_columns(["bucket", "pair", "word", "n"])

    found = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        count, "bucket bigint, pair bigint, word bigint, n bigint"
    ).groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    steps = found[["pair", "word"]].to_numpy(float)
    chances = np.c_[np.where(steps == NEVER, 0, 2 ** (steps / STEPS)), np.ones(len(steps))]
    return learn_mixture(found["bucket"].to_numpy(int), chances, found["n"].to_numpy(float))


def language_scores(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score every row's whole text under a model of the rows where ``learn`` is true.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score). Scores are log10 chances of
    the text: ``base_score`` by single words with one added to every count, ``score`` by the model.
    A null text counts as empty, which is the end mark alone. Rows with equal or null ids are
    scored like any others. Without rows to learn from, every word is equally likely.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    many = 1 + size // block_bytes
    dealt = docs.select(
        F.pmod(F.xxhash64(id_col, text_col), F.lit(many)).alias("block"), F.col(id_col).alias("id"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).alias("whole"),
    )
    blocks = map_texts(
        dealt, "whole", ["block", "id", "learn"], [("text", "binary")],
        lambda: lambda texts: [[zlib.compress(lowered(t), 1) for t in texts]],
    )
    # Shuffled once. Kept as they lie, so that counting, learning and scoring find each block in place;
    # Spark knows where blocks lie once they have been written.
    tasks = max(-(-many // BLOCKS_OF_TASK), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = blocks.repartition(tasks, "block").persist(StorageLevel.DISK_ONLY)
    blocks.count()
    counts = cut_lineage(count_grams(blocks, many))
    total, different = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "different")]).first()
    weights = fit_mixture(blocks, counts, total, different)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        grams = Grams.of(texts)
        seen = Estimates.of(grams, found, total)
        w = weights[seen.bucket]
        if total:
            chance = w[:, 0] * seen.pair + w[:, 1] * seen.word + w[:, 2] / (different + 1)
        else:
            chance = np.ones(len(w))
        starts = np.cumsum(grams.sizes) - grams.sizes
        base = np.log10((seen.count + 1) / (total + different + 1))
        return pa.table({
            id_col: texts.column("id"), "n_tokens": pa.array(grams.sizes, pa.int64()),
            "n_known": pa.array(np.add.reduceat((seen.count > 0).astype(np.int64), starts)),
            "train_tokens": pa.array([total] * len(starts), pa.int64()),
            "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(np.log10(chance), starts)),
        })

    kind = docs.schema[id_col].dataType.simpleString()
    scores = cut_lineage(blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        score, f"`{id_col}` {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    ))
    blocks.unpersist()
    return scores
