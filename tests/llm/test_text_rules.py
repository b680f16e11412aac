import re

import numpy as np
import pytest

from skylane.llm.personal_data import base_spans, iban_valid, luhn, masked, personal_data, scored_spans, written
from skylane.llm.quality_rules import (
    RATES, drop_poor_documents, fit_rules, judged, learn_rules, rules_expression, text_statistics,
)
from tests.llm.odd_rows import documents, odd_documents


def _slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", s)) and s in lines[:i] for i, s in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


@pytest.mark.parametrize("text", [
    "", " \n\t", "a b c a b c a b", "a a a a", "x y z\nx y z\n\nx y z\r\n \n ", "é ü #*$ <b>|", "a b c d a b c e b c d",
])
def test_counts_match_brute_force(text):
    assert text_statistics(text)[:5] == _slow_counts(text)


def test_learned_rules_find_a_planted_condition(spark):
    rng = np.random.default_rng(5)
    table = {r: rng.random(4000) for r in RATES}
    bad = (table[RATES[0]] > 0.8) & (table[RATES[3]] < 0.5) | (table[RATES[1]] > 0.95)
    rules = learn_rules(table, bad)
    rows = spark.createDataFrame([tuple(map(float, r)) for r in zip(*table.values())], ", ".join(f"{r} double" for r in RATES))
    found = np.array([r[0] > 0 for r in rows.select(rules_expression(rules)).collect()])
    assert (found == bad).mean() > 0.97
    assert learn_rules(table, np.zeros(4000, bool)) == []


def test_rules_learned_from_documents_keep_clean_ones(spark):
    clean = [" ".join(f"w{i * j % 101}{j}" for j in range(60 + i)) for i in range(90)]
    noisy = [t.replace(" ", "*** ") for t in clean]
    docs = documents(spark, clean + noisy)
    labels = spark.createDataFrame([(i, int(i < 90)) for i in range(180)], "doc_id long, quality int")
    rules = fit_rules(docs, labels)
    kept = drop_poor_documents(docs.union(docs), rules)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*range(90)] * 2)  # repeated rows stay
    odd = judged(odd_documents(spark), rules, ["doc_id", "text"]).collect()
    assert len(odd) == odd_documents(spark).count()
    assert all(r.base_failed and not r.kept for r in odd if len((r.text or "").split()) < 50)
    assert judged(docs.where("false"), fit_rules(docs, labels.where("false")), ["doc_id"]).count() == 0


# The personal data below is made up for the tests.
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _slow_spans(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0], flags=re.A)
            good = (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            )
            if good:
                out.append((kind, *m.span()))
    return out


def test_base_spans_match_plain_patterns():
    rng = np.random.default_rng(2)
    parts = ["a", "b.c", "@", "x@y.de", "_", "4111 1111-1111 1111", "1", "25", ".", "300", "10.0.0.1", "+1 (555) 010-9999", "+", " ", "-", "é", "\n"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(0, 12)))
        assert base_spans(text) == _slow_spans(text), repr(text)


def test_context_and_check_sums_add_spans():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert iban_valid("GB82 WEST 1234 5698 7654 32") and not iban_valid("GB83 WEST 1234 5698 7654 32")
    text = "Pay to GB82 WEST 1234 5698 7654 32. Tel: 030 123 4567, order 030 123 4567 890."
    spans = scored_spans(text, [])
    assert [k for k, _, _ in spans] == ["iban", "phone_in_context"]
    assert masked(text, spans).startswith("Pay to <iban>. Tel: <phone_in_context>, order")
    assert scored_spans("In 1999 and 2001 there were 12 345 678 of them.", []) == []


@pytest.mark.parametrize("text", [  # account numbers made up for the test, or from published format examples
    "<AT61 1904 3002 3457 3201> BIC BKAUATWW", "Send <BE68 5390 0754 7034> EUR 20", "<BE68539007547034> 2024 1234 done",
    "<AT61 1904 3002 3457 3201> <BE68 5390 0754 7034> <GB82 WEST 1234 5698 7654 32>", "REF AB12 CDEF GHIJ <BE68 5390 0754 7034> EUR",
    "<DE89 3704 0044 0532 0130 00> 12", "BE69 5390 0754 7034 EUR",
])
def test_ibans_end_before_the_words_behind_them(text):
    plain = re.sub("[<>]", "", text)
    assert masked(plain, [s for s in scored_spans(plain, []) if s[0] == "iban"]) == re.sub("<[^>]+>", "<iban>", text)


@pytest.mark.parametrize("text", [  # card numbers published for testing payments
    "card <4111 1111 1111 1111> 12/26", "Visa: <4111 1111 1111 1111> 123", "credit card <4111.1111.1111.1111>.",
    "card 2 <4111 1111 1111 1111> 12", "order 4111.1111.1111.1111", "card 4111 1111 1111 1112 12/26",
])
def test_cards_end_before_the_digits_behind_them(text):
    plain = re.sub("[<>]", "", text)
    assert masked(plain, base_spans(plain) + scored_spans(plain, base_spans(plain))) == re.sub("<[^>]+>", "<card_in_context>", text)


def test_personal_data_of_odd_and_long_texts(spark):
    docs = odd_documents(spark)
    rows = personal_data(docs, ["doc_id", "text"], with_masked=True).collect()
    assert len(rows) == docs.count()
    assert all(r.spans == "" and r.masked_text == (r.text or "") for r in rows)
    long = "9" * 200_000 + "a" * 200_000 + "@" + "." * 1000
    (row,) = personal_data(documents(spark, [long + " me@mail.example 10.1.2.3"]), ["doc_id"]).collect()
    assert (row.n_email, row.n_ip, row.n_card) == (1, 1, 0)
    assert row.base_spans == written(base_spans(long + " me@mail.example 10.1.2.3"))
    assert personal_data(docs.where("false"), ["doc_id"]).count() == 0
