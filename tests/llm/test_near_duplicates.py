import re

import numpy as np
from xxhash import xxh64_intdigest

from aeroload.llm.components import connected_components
from aeroload.llm.simhash import BITS, covering_masks, near_duplicates, near_links
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, radius):
    """Smallest member of each fingerprint's group, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= radius:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in root}


def test_fingerprints_and_groups(table, odd_rows):
    text = prose(2, 400)
    rows = [*odd_rows, (30, text), (31, text.upper()), (32, text + " end"), (33, prose(9, 400))]
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = components(set(prints), 4)
    smallest = {}
    for (doc_id, _), p in zip(rows, prints):
        known = smallest.get(groups[p])
        smallest[groups[p]] = doc_id if known is None else min(known, doc_id if doc_id is not None else known)
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    expected = [(i, signed(p), smallest[groups[p]]) for (i, _), p in zip(rows, prints)]
    assert sorted(map(tuple, near_duplicates(table(rows)).collect()), key=str) == sorted(expected, key=str)
    assert near_duplicates(table(rows).where("doc_id = -1")).count() == 0


def test_every_close_pair_agrees_on_a_mask():
    rng = np.random.default_rng(3)
    for level in range(3):
        masks = covering_masks(4, level)
        assert len(masks) == 31
        for _ in range(500):
            differing = sum(1 << int(bit) for bit in rng.choice(BITS, 4, replace=False))
            assert any(differing & mask == 0 for mask in masks)


def test_large_buckets_are_divided_without_losing_links(spark):
    rng = np.random.default_rng(1)
    prints = {0}
    for _ in range(400):
        prints.add(sum(1 << int(bit) for bit in set(rng.integers(0, 63, rng.integers(0, 7)))))
    links = near_links(spark.createDataFrame([(p,) for p in prints], "print long"), 4, bucket_size=20)
    labels = {r.node: r.root for r in connected_components(links).collect()}
    expected = components(prints, 4)
    groups = lambda label: {frozenset(p for p in prints if label(p) == value) for value in map(label, prints)}
    assert groups(lambda p: labels.get(p, p)) == groups(expected.get)


def test_components_of_a_long_chain_and_of_no_links(spark):
    chain = connected_components(spark.range(300).selectExpr("id a", "id + 1 b"))
    assert chain.count() == 301 and chain.select("root").distinct().count() == 1
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
