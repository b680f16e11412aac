import re

import pytest

from skylane.llm.source_mixing import mix_sources, mixed_copies, source_targets
from tests.llm.odd_rows import documents, odd_documents


def _slow_targets(sizes, weights=(1, 2, 3), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 20, "d": 500, None: 3}, {"a": 5}, {"a": 0, "b": 7}, {"a": 0}, {"é": 10, "z": 10, "Z": 900, "b": 1},
])
def test_targets_match_repeated_sharing(spark, sizes):
    rows = source_targets(spark.createDataFrame([*sizes.items()], "source string, source_size long")).collect()
    want = _slow_targets(sizes)
    assert {r.source: pytest.approx(r.target) for r in rows} == want


def test_taken_words_come_near_targets_and_reruns_agree(spark):
    texts = ["w " * (1 + i * 37 % 211) for i in range(3000)]
    sources = [("a", "a", "a", "b", None)[i % 5] for i in range(3000)]
    docs = documents(spark, texts, sources)
    rows = mixed_copies(docs).collect()
    assert len(rows) == 3000
    for source in ("a", "b", None):
        own = [r for r in rows if r.row.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert max(r.copies for r in own) <= 3
    again = mixed_copies(docs.repartition(7)).collect()
    assert {r.row.doc_id: r.copies for r in rows} == {r.row.doc_id: r.copies for r in again}
    assert mix_sources(docs).count() == sum(r.copies for r in rows)


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = mixed_copies(docs).collect()
    assert len(rows) == docs.count()
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")) for r in rows)
    assert mix_sources(docs).columns == docs.columns
    assert mixed_copies(docs.where("false")).count() == 0
