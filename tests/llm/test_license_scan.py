import random
import re

import pytest

from skylane.llm.license_scan import NOTICES, PHRASES, license_notices
from tests.llm.odd_rows import documents, odd_documents


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_phrases(text):
    words = words_of(text)
    places = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), sorted({label for _, label in places})


def expected_notices(text, least=0.8):
    """Labels and best share by comparing every block with every notice."""
    words, found = words_of(text), {}
    for label, notice in NOTICES:
        own, step = {*words_of(notice)}, 1
        while step < len(words_of(notice)):
            step *= 2
        for start in range(0, len(words), step):
            shared = len(own & {*words[start : start + 2 * step]})
            if shared >= least * len(own):
                found[label] = max(found.get(label, 0), shared / len(own))
    return found


def result(row):
    return row.n_words, row.n_phrases, row.first_word, row.last_word, row.phrase_labels


def test_phrases_and_notices_match_a_full_comparison(spark):
    pick = random.Random(5)
    pool = [w for _, t in [*PHRASES, *NOTICES] for w in t.split()] + ["plain", "words", "the", "of"]
    texts = [" ".join(pick.choices(pool, k=pick.choice([3, 30, 300]))) for _ in range(60)]
    for _, notice in NOTICES:
        words = notice.split()
        texts.append(" ".join(["before"] * pick.randrange(40) + [w for w in words if pick.random() < 0.9] + ["after"] * 9))
    texts += ["cc by cc by", "(CC-BY) All Rights\nReserved.", "general public", "GENERAL  Public licenses"]
    rows = license_notices(documents(spark, texts), ["doc_id"]).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        phrases, notices = expected_phrases(text), expected_notices(text)
        assert result(row) == phrases
        assert row.labels == sorted({*phrases[4], *notices})
        assert row.score == pytest.approx(max([*notices.values(), *[1.0] * bool(phrases[1])], default=0))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = license_notices(docs, ["doc_id", "kept"]).collect()
    expected = [(d.doc_id, *expected_phrases(d.text)) for d in docs.collect()]
    assert sorted([(r.doc_id, *result(r)) for r in rows], key=str) == sorted(expected, key=str)
    twice = documents(spark, ["all rights reserved"] * 2, ids=[1, 1])
    assert [r.n_phrases for r in license_notices(twice, ["doc_id"]).collect()] == [1, 1]
    assert license_notices(docs.limit(0), ["doc_id"]).collect() == []
