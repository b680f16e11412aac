"""The queries over stored tables, compared with plain Python versions of what they return."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from skylane.llm import queries
from skylane.llm.personal_data import luhn
from tests.llm.odd_rows import SCHEMA

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "The quick brown fox jumps over the lazy dog near the old river bank today. "
TEXTS = [  # personal data made up for the test
    SENTENCE * 6, SENTENCE * 6, SENTENCE * 5 + "one more thing", "Write to ann@mail.example or call +1 (555) 010-9999 now", None, "", " \n\t",
    "a b c a b c a b c " * 30, "Same line\nSame line\nother\nSame line", "card 4111-1111-1111-1111 at 10.0.0.1 and 999.1.1.1",
    "All rights reserved. " * 3, "ünï cödé 漢字 \U0001F600", "#*$ %& <b>|", "12 34 56", "Released under CC BY 4.0", "word " * 5000,
] + [f"{SENTENCE}{'even ' * i}{'odd ' * (i % 7)}" for i in range(30)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(i, t, ("en", "de")[i % 2], (None, "a", "b")[i % 3], None, "x", 1) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, None if i % 5 else 0) for i in range(0, len(TEXTS), 2)] + [(10_000, 1, 1), (11, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(0, "u", f"<article><h1>A &amp; B</h1><p>{SENTENCE}</p></article><footer>x</footer>"), (1, None, None), (2, "v", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_quality(spark, data):
    rows = by_id(queries.document_quality(spark, data))
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(k, k + 3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_personal_data(spark, data):
    rows = by_id(queries.document_personal_data(spark, data))
    for i, text in enumerate(TEXTS):
        spans = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text or "")]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text or "")
        spans += [("ip", m) for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
        for kind, pattern, sizes in (("card", r"[0-9]([\x20-]?[0-9])+", range(16, 20)), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", range(8, 16))):
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                if len(digits) in sizes and (kind == "phone" or luhn(digits)):
                    spans.append((kind, m))
        written = ",".join(f"{k}:{m.start()}:{m.end()}" for k, m in spans)
        assert rows[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(a == k for a, _ in spans) for k in ("email", "ip", "card", "phone")]
        assert rows[i].spans.startswith(written)


def test_source_mix(spark, data):
    rows = by_id(queries.source_mix(spark, data))
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    for source in range(3):
        own = [rows[i] for i in range(source, len(TEXTS), 3)]
        assert [r["size"] for r in own] == sizes[source::3]
        assert {r.source_size for r in own} == {sum(sizes[source::3])} and len({r.target for r in own}) == 1
        assert all(r.taken in [k * r["size"] for k in range(4)] for r in own)
    assert sum(rows[i].target for i in range(3)) == pytest.approx(sum(sizes))


def test_packed_sequences(spark, data):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    rows = sorted(queries.packed_sequences(spark, data).collect(), key=lambda r: (r.doc_id, r.piece))
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.length for r in own) == len(ids) and (len(own) == 1 or len(ids) > 2048)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes())


def test_language_scores(spark, data):
    rows = by_id(queries.document_language_scores(spark, data))
    tokens = [[*WORD.findall(lowered(t)), None] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if remainder(i, 7) != 2 for w in t)
    total, different = sum(counts.values()), len(counts)
    for i, text in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in text)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (remainder(i, 7) == 2, len(text), total)
        assert (r.n_known, r.base_score) == (sum(counts[w] > 0 for w in text), pytest.approx(base))


def test_page_texts(spark, data):
    rows = by_id(queries.page_texts(spark, data), "page_id")
    text = f"A & B\n{SENTENCE.strip()}"
    assert {i: (r.url, r.text, r.n_chars) for i, r in rows.items()} == {0: ("u", text, len(text)), 1: (None, "", 0), 2: ("v", "", 0)}


def test_languages(spark, data):
    rows = by_id(queries.document_languages(spark, data))
    for i, text in enumerate(TEXTS):
        letters = any(c.isalpha() for c in text or "")
        assert rows[i].held_out == (remainder(i, 5) == 0)
        assert rows[i].lang_pred in (("en", "de") if letters else ("und",)) and 0 <= rows[i].score <= 1


def test_copies(spark, data):
    rows = by_id(queries.document_copies(spark, data))
    for i, text in enumerate(TEXTS):
        own = [j for j, t in enumerate(TEXTS) if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(rows[i]) == (i, max(own), len(own), i == max(own), digest)


def test_near_groups(spark, data):
    rows = by_id(queries.near_document_groups(spark, data))
    prints = []
    for text in TEXTS:
        words = WORD.findall(lowered(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = [*range(len(TEXTS))]
    for _ in TEXTS:  # the smallest number spreads over all links
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert {i: (r.fingerprint, r.component_id) for i, r in rows.items()} == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_licenses(spark, data):
    rows = by_id(queries.document_licenses(spark, data))
    assert (rows[10].n_words, rows[10].n_base, rows[10].first_word, rows[10].last_word, rows[10].base_labels) == (9, 3, 0, 6, "reserved")
    assert (rows[14].n_base, rows[14].first_word, rows[14].base_labels, rows[14].score) == (1, 2, "cc-by", 1.0)
    assert (rows[4].n_words, rows[4].n_base, rows[4].first_word, rows[4].labels, rows[4].score) == (0, 0, None, "", 0.0)
