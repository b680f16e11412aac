"""Accept or reject documents by learned threshold rules over text statistics.

The rules form a decision list learned from labelled documents by sequential covering: a rule for
rejecting is grown condition by condition on one part of the examples, pruned on the rest, and
kept while it stays precise there; the examples it covers are set aside and the next rule is
grown. A finished list reads as ordered conditions and is emitted as one Spark conditional
expression.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylane.llm.texts import map_texts

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RATES = [
    "symbols_per_word", "repeat_share", "dup_line_share", "upper_share", "digit_share", "marks_per_word",
    "mean_word_chars",
]


def text_statistics(text: str) -> tuple:
    """Counts and rates of one text, in the order of ``COUNTS`` and ``RATES``."""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    space = sum(map(text.count, " \t\n\v\f\r"))
    chars = len(text) - space
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    dup_lines = len(lines) - len({*lines})
    windows = [*zip(words, words[1:], words[2:])]
    repeat = 0
    if len({*windows}) < len(windows):
        seen, until = Counter(windows), 0
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeat += i + 3 - max(i, until)
                until = i + 3
    letters = max(1, chars)
    upper = sum(map(str.isupper, text)) if not text.islower() else 0
    return (
        n, chars, symbols, dup_lines, repeat,
        symbols / max(1, n), repeat / max(1, n), dup_lines / max(1, len(lines)), upper / letters,
        sum(map(text.count, "0123456789")) / letters, sum(map(text.count, "!?")) / max(1, n),
        chars / max(1, n),
    )


def with_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep`` and the text statistics of every row; a null text has no words."""
    fields = [*((c, "bigint") for c in COUNTS), *((r, "double") for r in RATES)]
    return map_texts(docs, text_col, keep, fields, lambda: lambda texts: [*zip(*map(text_statistics, texts))])


@dataclass(frozen=True)
class Condition:
    """``column`` at most (or, if ``above``, at least) ``threshold``."""

    column: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.column] >= self.threshold if self.above else table[self.column] <= self.threshold

    def expression(self) -> Column:
        return F.col(self.column) >= self.threshold if self.above else F.col(self.column) <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(and_, (c.holds(table) for c in rule), rows)


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for the bad examples among ``rows``."""
    p, n = int((rows & bad).sum()), int(rows.sum())
    base, best = np.log2(p / n), (1e-9, None)
    for column, values in table.items():
        order = np.argsort(values[rows], kind="stable")
        v, b = values[rows][order], bad[rows][order]
        ends = np.flatnonzero(np.r_[v[1:] != v[:-1], False])  # a threshold lies between different values
        hits = np.cumsum(b)[ends]
        for above, got, size in ((False, hits, ends + 1), (True, p - hits, n - ends - 1)):
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(got > 0, got * (np.log2(got / size) - base), 0)
            if len(gain) and gain.max() > best[0]:
                i = int(np.argmax(gain))
                best = (float(gain[i]), Condition(column, above, float((v[ends[i]] + v[ends[i] + 1]) / 2)))
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, seed: int = 1) -> list[Rule]:
    """Ordered rules that recognise the ``bad`` examples; none if the examples don't support any.

    Two thirds of the examples grow a rule and the rest prune it. The list ends at the first rule
    that isn't at least ``precision`` right on both parts.
    """
    left = np.ones(len(bad), bool)
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    rules: list[Rule] = []
    while (left & growing & bad).any() and (left & ~growing & bad).any():
        rule, rows = (), left & growing
        while not bad[rows].all():
            condition = _best_condition(table, bad, rows)[1]
            if condition is None:
                break
            rule, rows = (*rule, condition), rows & condition.holds(table)

        def worth(r: Rule) -> float:
            hit = _covers(r, table, left & ~growing)
            return (2 * int((hit & bad).sum()) - int(hit.sum())) / max(1, int(hit.sum()))

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        right = [bad[_covers(rule, table, left & part)] for part in (growing, ~growing)] if rule else []
        if not right or any(len(r) == 0 or r.mean() < precision for r in right):
            break
        tightest = {(c.column, c.above): c for c in rule}  # a later condition on a column is the stricter
        rule = tuple(tightest.values())
        rules.append(rule)
        left &= ~_covers(rule, table, left)
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """Number of the first rule that holds, from 1; 0 if none does."""
    found = F.lit(0)
    for i, rule in reversed([*enumerate(rules, 1)]):
        found = F.when(reduce(and_, (c.expression() for c in rule)), F.lit(i)).otherwise(found)
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, examples: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> list[Rule]:
    """Learn rejecting rules from documents labelled ``quality`` 0 or 1.

    At most about ``examples`` labelled documents are used, chosen by a hash of their id. This
    bounds what is broadcast to find their texts, and only their statistics reach Spark's driver.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).select(id_col, "quality")
    share = examples / max(examples, known.count())
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
    # In the order of a hash, whatever order and parts the rows are read in.
    found = with_statistics(texts, ["quality", id_col], text_col).orderBy(F.xxhash64(id_col), *RATES, "quality").toPandas()
    return learn_rules({r: found[r].to_numpy(float) for r in RATES}, found["quality"].to_numpy() == 0)


def judged(docs: DataFrame, rules: list[Rule], keep: list[str], text_col: str = "text", least_words: int = 50,
           most_repeated: float = 0.5) -> DataFrame:
    """Statistics and verdict for every row: base_failed, rule (that rejects it, or 0) and kept.

    A document fails outright with fewer than ``least_words`` words or a larger share of repeated
    words than ``most_repeated``; null and empty texts do. Others are kept unless a rule holds.
    """
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.lit(most_repeated) * F.col("n_words"))
    return with_statistics(docs, keep, text_col).withColumn("base_failed", failed).withColumn(
        "rule", rules_expression(rules)
    ).withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def drop_poor_documents(docs: DataFrame, rules: list[Rule], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, repeated rows included. Columns may have any names."""
    plain = [f"_{i}" for i in range(len(docs.columns))]
    found = judged(docs.toDF(*plain), rules, plain, plain[docs.columns.index(text_col)])
    return found.where("kept").select(*plain).toDF(*docs.columns)
