import random

import numpy as np
import xxhash

from skylane.llm.near_copies import drop_near_copies, fingerprint_links, near_copies, trie_links
from skylane.operators.graph import connected_components
from tests.llm.odd_rows import documents, odd_documents


def _slow_fingerprint(text, n=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_groups(values, budget):
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if bin(a ^ b).count("1") <= budget and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def _values(seed, clusters, members):
    rng = random.Random(seed)
    out = set()
    for _ in range(clusters):
        v = rng.getrandbits(64)
        for _ in range(members):
            out.add(v)
            v ^= 1 << rng.randrange(64)
            v ^= rng.choice([0, 1 << rng.randrange(64), 7 << rng.randrange(60)])
    return sorted(out)


def test_trie_links_connect_what_brute_force_connects():
    for seed in range(5):
        values = _values(seed, 12, 12)
        group = _slow_groups(values, 2)
        parent = {v: v for v in values}
        for i, j in trie_links(np.array(values, np.uint64), 2):
            assert bin(values[i] ^ values[j]).count("1") <= 2
            a, b = (min(values[i], values[j]), max(values[i], values[j]))
            old, new = parent[b], parent[a]
            parent = {v: new if p == old else p for v, p in parent.items()}
        assert len({*parent.values()}) == len({*group.values()})


def test_trie_descends_below_large_nodes():
    values = np.arange(300, dtype=np.uint64) * np.uint64(8)
    assert len(trie_links(values, 2)) == 299


def test_divided_nodes_give_the_same_groups(spark):
    values = _values(7, 6, 20)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    group = _slow_groups(values, 2)
    for size in (8, 8192):
        links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2, size)
        found = {r.node % (1 << 64): r.component for r in connected_components(links).collect()}
        together = {}
        for v in values:
            together.setdefault(found.get(v, v), set()).add(group[v])
        assert all(len(s) == 1 for s in together.values())
        assert len(together) == len({*group.values()})


def test_near_copies_against_brute_force_with_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base.replace("word7 ", "other "), base + " end", base.upper(), "short one", None, ""]
    for docs in (documents(spark, texts), odd_documents(spark)):
        rows = docs.collect()
        fps = [_slow_fingerprint(r.text) for r in rows]
        group = _slow_groups(sorted({*fps}), 2)
        first = {}
        for r, f in zip(rows, fps):
            if r.doc_id is not None:
                first[group[f]] = min(first.get(group[f], r.doc_id), r.doc_id)
        want = sorted((str(r.doc_id), f"{f:016x}", str(first.get(group[f]))) for r, f in zip(rows, fps))
        assert sorted((str(r[0]), r[1], str(r[2])) for r in near_copies(docs).collect()) == want
        left = drop_near_copies(docs)
        assert left.columns == docs.columns
        assert left.count() == len({*group.values()})


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert near_copies(docs).count() == 0
    assert drop_near_copies(docs).count() == 0
