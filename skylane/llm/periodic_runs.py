"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words that stay the same when shifted by its period, at least a few periods
long, and that no neighbouring word extends. All runs of all texts are found exactly.

Short periods are scanned directly: each text is compared with itself shifted by one word, by two,
and so on. Longer ones are found scale by scale, each covering periods from P up to 2P. There,
every stretch of 2P words gets a value, and the least value of each window of P such stretches is
marked, its minimizer. Inside a run with one of these periods the marks repeat at the distance of
the period, and the same stretch can't occur in between. So neighbouring marks of equal value at
such a distance are the seeds; each is extended as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skylane.llm.texts import map_texts

#: Periods below this are scanned directly; it is the first scale's period.
DIRECT = 8
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_numbers(texts: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Words of all texts in one line, equal numbers for equal words; a number of its own ends each text."""
    words = pa.array([w for words in texts for w in words], pa.binary())
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum([len(words) for words in texts])
    return np.insert(numbers, ends, -1 - np.arange(len(texts)))


def _scan_lag(line: np.ndarray, lag: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, lag) of all stretches of ``least`` words or more that agree with their shift by ``lag``."""
    same = np.r_[False, line[lag:] == line[:-lag], False]
    starts, ends = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
    lengths = ends - starts + lag
    long = lengths >= least
    return [(s, n, lag) for s, n in zip(starts[long].tolist(), lengths[long].tolist(), strict=True)]


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many of the first elements are equal, looking no further than about twice as many."""
    at, step = 0, 64
    most = min(len(left), len(right))
    while at < most:
        differ = np.flatnonzero(left[at : at + step][: most - at] != right[at : at + step][: most - at])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return most


def _marks(values: np.ndarray, window: int) -> np.ndarray:
    """Places of the least value of every ``window`` (a power of two) neighbouring values."""
    place = np.arange(len(values))
    width = 1
    while width < window:
        left, right = place[:-width], place[width:]
        place = np.where(values[left] <= values[right], left, right)
        width *= 2
    return np.unique(place)


def _scan_scale(line: np.ndarray, values: np.ndarray, period: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs with periods from ``period`` up to twice that; ``values`` stand for 2 * period words each."""
    marks = _marks(values, period)
    marks = marks[np.argsort(values[marks], kind="stable")]
    distance = np.diff(marks)
    seeds = (values[marks[1:]] == values[marks[:-1]]) & (distance >= period) & (distance < 2 * period)
    found, covered = [], {}
    order = np.argsort(marks[:-1][seeds], kind="stable")
    for at, lag in zip(marks[:-1][seeds][order].tolist(), distance[seeds][order].tolist(), strict=True):
        if at < covered.get(lag, 0):
            continue
        ahead = _agreeing(line[at:], line[at + lag :])
        back = _agreeing(line[:at][::-1], line[: at + lag][::-1])
        covered[lag] = at + ahead
        if back + ahead + lag >= repeats * lag:
            found.append((at - back, back + ahead + lag, lag))
    return found


def line_runs(line: np.ndarray, longest: int, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run in a line of numbers, by start and period.

    A run has at least ``least`` numbers and ``repeats`` (4 or more) periods. ``longest`` bounds its length.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than 4 periods may hold no repeated minimizer")
    found = []
    for lag in range(1, min(DIRECT, longest // repeats + 1)):
        found += _scan_lag(line, lag, max(least, repeats * lag))
    values, width, period = line.view(np.uint64) * MIX, 1, DIRECT
    while period * repeats <= longest:
        while width < 2 * period:
            left, right = values[:-width], values[width:]
            values = (left ^ (left >> np.uint64(29))) * MIX + (right ^ (right >> np.uint64(32)))
            width *= 2
        found += [r for r in _scan_scale(line, values, period, repeats) if r[1] >= least]
        period *= 2
    periods: dict[tuple[int, int], int] = {}
    for start, length, lag in found:  # a multiple of a run's period gives the same stretch again
        periods[start, length] = min(lag, periods.get((start, length), lag))
    return sorted(((start, length, lag) for (start, length), lag in periods.items()), key=itemgetter(0, 2))


def text_runs(texts: Sequence[str], least: int = 6, repeats: int = 4) -> list[list]:
    """Per text: starts, lengths and periods of its runs, and the text with every run cut to one period."""
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    sizes = np.array([len(w) for w in words])
    line = word_numbers(words)
    begins = np.cumsum(sizes + 1) - sizes - 1
    runs = line_runs(line, int(sizes.max(initial=0)), least, repeats)
    owner = np.searchsorted(begins, [r[0] for r in runs], side="right") - 1
    of: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, (start, length, lag) in zip(owner.tolist(), runs, strict=True):
        of[text].append((start - int(begins[text]), length, lag))
    collapsed = []
    for own, found in zip(words, of, strict=True):
        change = np.zeros(len(own) + 1, np.int64)
        for start, length, lag in found:
            change[start + lag] += 1
            change[start + length] -= 1
        kept = own if not found else [w for w, repeated in zip(own, np.cumsum(change)[:-1].tolist(), strict=True) if not repeated]
        collapsed.append(b" ".join(kept).decode("utf-8", "surrogatepass"))
    return [*([[r[i] for r in found] for found in of] for i in range(3)), collapsed]


def periodic_runs(
    docs: DataFrame, keep: Sequence[str], text_col: str = "text", least: int = 6, repeats: int = 4,
) -> DataFrame:
    """Columns ``keep`` of every row, the runs in its whole text, and the text without repeats.

    Adds starts, lengths and periods, arrays with one entry per run in order of start and period
    (words, counted from 0), and ``collapsed``: the text's words joined by single spaces, without
    those that any run holds after its first period. A run has at least ``least`` words and
    ``repeats`` periods; its period is the smallest one.

    A null text counts as empty and has no runs. Equal rows give equal results, and an empty table
    an empty one. Other columns of ``docs`` are not looked at.
    """
    fields = [("starts", "array<bigint>"), ("lengths", "array<bigint>"), ("periods", "array<bigint>"), ("collapsed", "string")]
    return map_texts(docs, text_col, keep, fields, lambda: lambda texts: text_runs(texts, least, repeats))
