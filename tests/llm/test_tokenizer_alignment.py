import hashlib
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skylane.llm.queries import tokenizer_path
from skylane.llm.tokenizer_alignment import aligned_tokens, piece_bytes
from skylane.llm.tokens import byte_vocabulary
from tests.llm.odd_rows import documents, odd_documents

BYTE_LEVEL, PIECES = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")


def ends(ids, of):
    """Token number by the byte offset where it ends."""
    found, at = {}, 0
    for i, token in enumerate(ids):
        at += len(of[token])
        found[at] = i
    return found


def expected(texts):
    """The result for each text, worked out token by token."""
    a_model, b_model = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = {i: t for t, i in byte_vocabulary(BYTE_LEVEL).items()}, piece_bytes(b_model)
    rows, counts = [], Counter()
    for text in texts:
        whole = b" " + (text or "").encode()
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        if not text or b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole:
            rows.append(None)
            continue
        in_a, in_b = ends(a, a_bytes), ends(b, b_bytes)
        groups, links, i, j = [], [], 0, 0
        for at in sorted(in_a.keys() & in_b.keys()):
            groups.append(",".join(map(str, a[i : in_a[at] + 1])) + "|" + ",".join(map(str, b[j : in_b[at] + 1])))
            links.append((a[in_a[at]], b[in_b[at]]))
            i, j = in_a[at] + 1, in_b[at] + 1
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (0, 0, 0, 0, 0, 0, "") if r is None else
        (r[0], r[1], len(r[2]), len(r[2]), sum(counts[x] == most[x[1]] for x in r[2]), sum(counts[x] for x in r[2]), r[3])
        for r in rows
    ]


def check(spark, docs):
    given = docs.collect()
    rows = aligned_tokens(docs, ["doc_id"], BYTE_LEVEL, PIECES).collect()
    wanted = [(d.doc_id, *e) for d, e in zip(given, expected([d.text for d in given]), strict=True)]
    assert sorted(map(tuple, rows), key=str) == sorted(wanted, key=str)


def test_links_match_a_token_by_token_comparison(spark):
    check(spark, documents(spark, [
        "The tokenizers disagree about unbelievably uncommon words.", "words words  words\n\nwords", "naïve café 漢字かな \U0001F600",
        "<|endoftext|> and <s> are plain text here", "a\x00b", "x ▁ y", " leading", "trailing ", "1234567 3.14159",
        "The tokenizers disagree about unbelievably uncommon words.",
    ]))


def test_odd_rows(spark):
    check(spark, odd_documents(spark))
    assert aligned_tokens(odd_documents(spark).limit(0), ["doc_id"], BYTE_LEVEL, PIECES).collect() == []
