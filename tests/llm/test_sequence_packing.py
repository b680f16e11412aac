import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from skylane.llm.sequence_packing import best_fit, empty_bins, pack_documents
from skylane.llm.tokens import ByteLevelIds
from tests.llm.odd_rows import documents, odd_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _ids(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_ids_match_another_implementation(vocabulary):
    tokenizer, fast = Tokenizer.from_file(vocabulary), ByteLevelIds(vocabulary)
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    parts = [" ", "  ", "\n", " \n ", "\t", "a", "Bc", "it's", "'s", "12", "é", "漢", "!?", " ", "\x1f", "\f", "\0", "\u2003", "<|endoftext|>", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(5000)]
    for text, ids in zip(texts, fast(texts)):
        assert ids == _ids(tokenizer, text), repr(text)


def test_pieces_restore_documents_and_sequences_have_no_gaps(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = odd_documents(spark)
    rows = pack_documents(docs, vocabulary, with_ids=True).collect()
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(_ids(tokenizer, r.text or "") + bytes(4))
    whole = defaultdict(bytes)
    for r in sorted((r for r in rows if r.doc_id is not None and len(texts[r.doc_id]) == 1), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) // 4 and zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        whole[r.doc_id] += r.ids
    assert all([w] == texts[i] for i, w in whole.items())
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for place in places.values():
        at = 0
        for offset, length in sorted(place):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.length for r in rows) == sum(len(w) // 4 for ws in texts.values() for w in ws)
    assert pack_documents(documents(spark, ["x"]).where("false"), vocabulary).count() == 0


def test_local_search_empties_bins():
    # Best fit opens 3 bins for these; exchanging items between bins fits them into 2.
    lengths = np.array([4, 4, 3, 3, 3, 3])
    bins = best_fit(lengths, 10)
    assert len({*bins}) == 3
    better = empty_bins(lengths, bins, 10)
    assert len({*better}) == 2
    assert np.bincount(better, lengths).max() <= 10


def test_packing_never_overfills_and_never_grows():
    rng = np.random.default_rng(3)
    for trial in range(30):
        lengths = rng.integers(1, 100 if trial % 2 else 60, size=rng.integers(1, 200))
        bins = best_fit(lengths, 100)
        better = empty_bins(lengths, bins, 100)
        fill = np.bincount(better, lengths)
        assert fill.max() <= 100
        assert -(-lengths.sum() // 100) <= np.count_nonzero(fill) <= len({*bins})
