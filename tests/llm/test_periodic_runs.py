import random

import pytest

from skylane.llm.periodic_runs import line_runs, periodic_runs, text_runs, word_numbers
from tests.llm.odd_rows import odd_documents


def every_run(words, least=6, repeats=4):
    """Runs by comparing the text with itself at every distance."""
    found = {}
    for lag in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[lag:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + lag >= max(least, repeats * lag):
                    found.setdefault((start, i - start + lag), lag)
                start = None
    return sorted(((s, n, lag) for (s, n), lag in found.items()), key=lambda r: (r[0], r[2]))


def repeating_text(pick):
    words = [str(pick.randrange(pick.choice([1, 2, 3, 50]))) for _ in range(pick.choice([0, 5, 40, 300]))]
    for _ in range(pick.randrange(3)):
        if len(words) > 10:
            lag, start = pick.randrange(1, len(words) // 3), pick.randrange(len(words))
            for i in range(start + lag, min(len(words), start + lag * pick.randrange(1, 9) + pick.randrange(lag))):
                words[i] = words[i - lag]
    return words


def test_runs_match_a_full_comparison():
    pick = random.Random(2)
    for _ in range(300):
        texts = [repeating_text(pick) for _ in range(3)]
        starts, lengths, periods, collapsed = text_runs([" ".join(t) for t in texts])
        for words, *found, rest in zip(texts, starts, lengths, periods, collapsed, strict=True):
            runs = every_run(words)
            assert list(zip(*found, strict=True)) == runs
            repeated = {i for s, n, lag in runs for i in range(s + lag, s + n)}
            assert rest == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_runs_of_every_scale():
    for lag in (1, 7, 8, 15, 16, 100, 255, 4099):
        words = [b"x%d" % i for i in range(lag)] * 4
        assert line_runs(word_numbers([words]), len(words)) == ([(0, 4 * lag, lag)] if lag > 1 else [])
        assert line_runs(word_numbers([[b"first", *words[:-1]]]), len(words)) == []


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError, match="4 periods"):
        line_runs(word_numbers([[b"a"] * 9]), 9, repeats=3)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = periodic_runs(docs, ["doc_id", "kept"]).collect()
    got = [(r.doc_id, [*zip(r.starts, r.lengths, r.periods, strict=True)]) for r in rows]
    expected = [(d.doc_id, every_run((d.text or "").split()[:3000]) if len(d.text or "") < 9000 else None) for d in docs.collect()]
    long = {i for i, runs in expected if runs is None}
    assert sorted([g for g in got if g[0] not in long], key=str) == sorted([e for e in expected if e[1] is not None], key=str)
    assert all(g[1] == [(0, 12_000, 997)] for g in got if g[0] in long)
    assert periodic_runs(docs.limit(0), ["doc_id"]).collect() == []
