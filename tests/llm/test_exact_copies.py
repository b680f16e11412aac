from collections import defaultdict

from skylane.llm.exact_copies import drop_exact_copies, exact_copies
from tests.llm.odd_rows import documents, odd_documents


def _expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    return {t: (max((i for i in ids if i is not None), default=None), len(ids)) for t, ids in groups.items()}


def test_groups_match_brute_force_for_any_number_of_blocks(spark):
    texts = ["abcdefgh", "abcdefgh", "abcdabcd", "abcd", "abcdefghi", "abcdefghi", "", None, "efghabcd", "a" * 33, "a" * 33, "a" * 34]
    docs = documents(spark, texts)
    want = _expected(docs.collect())
    for block in (1, 4, 5, 16384):
        got = exact_copies(docs, carry=["text"], block_chars=block).collect()
        assert len(got) == len(texts)
        for r in got:
            assert (r.keep_id, r.group_size) == want[r.text or ""]
            assert r.kept == (r.doc_id == r.keep_id)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    want = _expected(docs.collect())
    got = exact_copies(docs, carry=["text"]).collect()
    assert len(got) == docs.count()
    assert all((r.keep_id, r.group_size) == want[r.text or ""] for r in got)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "", r.doc_id or -1) for r in left.collect()) == sorted((t, k or -1) for t, (k, _) in want.items())


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert exact_copies(docs).count() == 0
    assert drop_exact_copies(docs).count() == 0
