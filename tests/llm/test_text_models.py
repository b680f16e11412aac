import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skylane.llm import language_model
from skylane.llm.language_id import LanguageModel, fit_languages, identified
from skylane.llm.language_model import END, language_scores, tokens
from skylane.llm.main_text import extracted_pages, main_text
from skylane.llm.token_matrices import best_fit_decreasing, token_matrices, write_token_matrices
from tests.llm.odd_rows import documents, odd_documents

SYLLABLES = {"aa": "ka ro ti", "ab": "ka ro mu", "ba": "sch end gg", "bb": "sch end ff"}


def _texts(lang, count, seed):
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return [" ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(40)) for _ in range(count)]


def test_languages_are_told_apart_on_texts_not_seen(spark):
    def table(seed):
        rows = [(t, lang) for lang in SYLLABLES for t in _texts(lang, 40, seed + len(lang))]
        return spark.createDataFrame(rows, "text string, lang string")

    model = fit_languages(table(1))
    assert len(model.within) == 2  # the two pairs of look-alikes
    rows = identified(table(99), model, ["lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    odd = identified(odd_documents(spark), model, ["text"]).collect()
    assert {r.lang_pred for r in odd if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert all(r.lang_pred in SYLLABLES for r in odd if any(c.isalpha() for c in r.text or ""))
    signs = spark.createDataFrame([("½ ² Ⅷ ①",), ("3 + 4",)], "text string")
    assert {r.lang_pred for r in identified(signs, model, ["text"]).collect()} == {"und"}
    assert identified(signs.limit(0), model, ["text"]).collect() == []
    none = fit_languages(table(1).where("false"))
    assert {r.lang_pred for r in identified(table(2), none, ["text"]).collect()} == {"und"}


def test_copies_of_a_text_are_one_example_of_its_language(spark, monkeypatch):
    rows = [(t, lang) for lang in ("aa", "ba") for t in _texts(lang, 20, 3)]
    rows += rows[:1] * 2000
    used = []
    monkeypatch.setattr(LanguageModel, "fit", lambda x, y: used.extend(y.tolist()))
    fit_languages(spark.createDataFrame(rows, "text string, lang string"), examples=100)
    assert sorted(used) == ["aa"] * 20 + ["ba"] * 20


def _plain_scores(texts, learned, weights):
    """(base_score, score) of each text from counts in plain dictionaries."""
    texts, learned = ([t.lower().encode() for t in some] for some in (texts, learned))
    words, pairs = Counter(), Counter()
    for t in learned:
        words.update(tokens(t))
        pairs.update(zip([END, *tokens(t)], tokens(t)))
    total, different = sum(words.values()), len(words)
    for t in texts:
        base = score = 0
        for before, w in zip([END, *tokens(t)], tokens(t)):
            alone = words[w] / total
            after = pairs[before, w] / words[before] if words[before] else alone
            mix = weights[int(np.log2(words[before] + 1))]
            base += np.log10((words[w] + 1) / (total + different + 1))
            score += np.log10(mix @ [after, alone, 1 / (different + 1)])
        yield base, score


def test_word_scores_match_plain_counts_of_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    weights = np.array([[k + 1, 2, 1] for k in range(64)]) / np.array([[k + 4] for k in range(64)])
    monkeypatch.setattr(language_model, "fit_mixture", lambda *_: weights)
    texts = [" ".join(rng.choices(["the", "of", "Red", "fox", "x", "y9"], [9, 8, 5, 3, 1, 1], k=30)) for _ in range(60)]
    new = ["the fox unseen", "", "THE of", "unseen unseen the"]
    docs = documents(spark, [*texts, *new])
    for size in (20, 100, 1 << 24):  # counts of several hundred blocks are merged in two levels
        rows = sorted(language_scores(docs, F.col("doc_id").isin([r.doc_id for r in docs.collect()[:60]]), block_bytes=size).collect())
        want = _plain_scores([*texts, *new], texts, weights)
        assert {r.train_tokens for r in rows} == {60 * 31}
        assert [(r.n_tokens, r.n_known) for r in rows[-4:]] == [(4, 3), (1, 1), (3, 3), (4, 2)]
        for r, (base, score) in zip(rows, want, strict=True):
            assert (r.base_score, r.score) == (pytest.approx(base), pytest.approx(score))


def test_messages_grow_with_the_number_of_blocks():
    codes = np.sort(np.random.default_rng(3).integers(0, 1 << 64, 50_000, np.uint64))
    for level in (1, 2):
        sent = language_model.sent_counts(5, codes, np.ones(len(codes), np.int64), level)
        assert sent.num_rows == language_model.FAN
        lengths = [len(language_model.unpacked(c.as_py())) for c in sent.column("codes")]
        assert sum(lengths) == len(codes)
        codes = codes[: lengths[0]]  # what the next level merges in one place


def test_words_get_different_codes():
    words = sorted({bytes([65 + i % 7] * (i % 90)) + b"%d" % (i // 90) for i in range(20_000)} | {b"", b"a", b"a\0", b"\0", b"\0\0"})
    codes = language_model.word_codes(pa.array([b"skipped", *words], pa.binary())[1:])
    assert len({*codes.tolist()}) == len(words) and (codes % 2 == 1).all()
    assert language_model.word_codes(pa.array(words[::-1], pa.binary())).tolist() == codes[::-1].tolist()


def test_pairs_improve_scores_of_texts_left_out(spark):
    rng = random.Random(8)

    def text():  # each word nearly fixes the next
        at, out = rng.randrange(20), []
        for _ in range(60):
            out.append(f"w{at}")
            at = (at * 7 + 3) % 20 if rng.random() < 0.9 else rng.randrange(20)
        return " ".join(out)

    docs = documents(spark, [text() for _ in range(350)])
    rows = language_scores(docs, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2").collect()
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)


def test_mixture_is_learned_from_every_text(spark, monkeypatch):
    seen = []
    learn = language_model.learn_mixture
    monkeypatch.setattr(language_model, "learn_mixture", lambda bucket, chances, n: seen.append(n.sum()) or learn(bucket, chances, n))
    docs = documents(spark, [f"word{i % 7} and word{i % 5}" for i in range(200)])
    language_scores(docs, F.lit(True), block_bytes=100)
    assert seen == [200 * 4]


def test_word_model_takes_odd_rows_and_no_rows(spark):
    docs = odd_documents(spark)
    for size in (1, 1 << 24):
        assert language_scores(docs, F.lit(True), block_bytes=size).count() == docs.count()
    unlearned = language_scores(docs, F.lit(False)).collect()
    assert len(unlearned) == docs.count() and {(r.n_known, r.base_score) for r in unlearned} == {(0, 0)}
    assert language_scores(docs.where("false"), F.lit(True)).count() == 0


PARAGRAPH = "This is a sentence of the article, and it has a few words; so it counts. "
PAGES = {
    "<html><body><nav><a>Home</a></nav><article><h1>Title</h1><p>%s<p>Short.</article><footer>(c)</footer></body></html>": "Title\n{}\nShort.",
    "<body><div id=menu><ul><li>One<li>Two</ul></div><div class='post'><h2>T</h2><p>%s</p><p>B &amp; C</p></div><div class='comments'><p>Nice, really nice, thank you all!</p></div>": "T\n{}\nB & C",
    "<main><p>a  \n <b>b</b>c<script>var x = '<p>';</script> d</p><form>Name</form><p>%s</p></main><aside><p>More, more, more.</p></aside>": "a bc d\n{}",
}


@pytest.mark.parametrize("page", PAGES)
def test_article_text_without_its_surroundings(page):
    assert main_text(page.replace("%s", PARAGRAPH * 3)) == PAGES[page].format((PARAGRAPH * 3).strip())


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">%s</div>', "<div class='no-sidebar'><article>%s</article></div>", '<section class="long-form">%s</section>',
    '<form id="page"><div class="with-header"><main>%s</main></div></form>',
])
def test_article_in_a_wrapper_named_after_its_surroundings(wrapper):
    article = f"<h1>Title</h1><p>{PARAGRAPH * 3}</p><div class=share>Share this!</div><figure><figcaption>A caption.</figcaption></figure><p>{PARAGRAPH * 2}</p>"
    page = f"<body><div class=menu>Home, news</div>{wrapper % article}<div class=footer>All rights reserved.</div></body>"
    assert main_text(page) == f"Title\n{(PARAGRAPH * 3).strip()}\nA caption.\n{(PARAGRAPH * 2).strip()}"


def test_short_article_beside_a_longer_advertisement():
    assert main_text(f"<div class=ad>{PARAGRAPH}</div><article><h1>Title</h1><p>A short text.</p></article>") == "Title\nA short text."


ARTICLE = f"<h1>Title</h1><p>{PARAGRAPH * 3}</p><p>Short.</p><p>{PARAGRAPH * 2}</p>"
ARTICLE_TEXT = f"Title\n{(PARAGRAPH * 3).strip()}\nShort.\n{(PARAGRAPH * 2).strip()}"


@pytest.mark.parametrize("page", [
    "<div>%s</div><div class=comments>" + f"<p>{PARAGRAPH * 5}</p>" * 9 + "</div>",  # a thread longer than the article
    "<div>One sentence before it.</div><div>%s</div><div>And one sentence behind.</div>",
    "<article>%s<ul><li>Mail</li><li>Print</li></ul></article><p>Not a part.</p>",
    "<div class=sidebar><p>Not a part.</p></div><div class='has-sidebar'>%s</div>",
])
def test_surroundings_stay_out(page):
    assert main_text(page % ARTICLE) == ARTICLE_TEXT


@pytest.mark.parametrize("part", ["<div>", '<a "', "<div class=menu>a", "<b><p>", "</p>", '<a ="'])
def test_broken_pages_take_time_in_proportion(part):
    begun = time.process_time()
    main_text(part * 50_000 + ">x")
    assert time.process_time() - begun < 20


def test_odd_pages(spark):
    pages = [None, "", "<", "plain text", "<p>a<p", "<script>x", "<!-- never closed", "</p></p>", "<p>" * 3000 + "deep", "<a <b>x</b>"]
    rows = extracted_pages(spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "page_id int, html string"), ["page_id"]).collect()
    texts = {r.page_id: r.text for r in rows}
    assert len(texts) == len(pages) and None not in texts.values()
    assert (texts[0], texts[3], texts[8]) == ("", "plain text", "deep")


def test_matrices_restore_every_document(spark, tmp_path):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = odd_documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"])
    write_token_matrices(docs, str(tmp_path / "out"), vocabulary, capacity=64)
    found = {}
    for r in spark.read.parquet(str(tmp_path / "out")).collect():
        ids, places = np.frombuffer(r.token_ids, "<u4"), np.frombuffer(r.position_ids, "<u4")
        assert len(ids) == len(places) == 64 and r.cu_seqlens[-1] == r.length
        for key, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert places[a:b].tolist() == [*range(b - a)]
            found.setdefault(key, {})[start] = ids[a:b].tolist()
    for r in docs.collect():
        parts = found[r.doc_id]
        whole = [i for s in sorted(parts) for i in parts[s]]
        assert whole == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 50256]
    assert token_matrices(docs.where("false"), vocabulary).count() == 0


def test_segment_tree_finds_the_tightest_room():
    rng = random.Random(6)
    for _ in range(50):
        lengths = [rng.randint(1, 50) for _ in range(rng.randint(1, 80))]
        rooms = []
        for n in sorted(lengths, reverse=True):
            fit = min((r for r in rooms if r >= n), default=None)
            if fit is not None:
                rooms.remove(fit)
            rooms.append((50 if fit is None else fit) - n)
        packed = best_fit_decreasing(lengths, 50)
        assert sorted(50 - sum(lengths[i] for i in s) for s in packed) == sorted(rooms)
