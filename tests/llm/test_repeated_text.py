"""The two substring operators against a direct search, on odd rows and in small buckets."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from aeroload.llm.stretches import joined_spans, named_parts, window_hashes
from aeroload.llm.substring_dedup import remove_repeated_words
from aeroload.llm.suffix_dedup import remove_repeated_strings
from tests.llm.conftest import prose


def without_repeated_words(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, split):
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [35, 9])
def test_repeated_words_as_in_a_direct_search(table, odd_rows, window):
    found = remove_repeated_words(table(odd_rows), window).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in found), key=str) == \
        without_repeated_words(odd_rows, window)


def without_repeated_strings(rows, length):
    """Rows with equal doc_id and text are one document; NULL comes first."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = True
            seen.add(data[i:i + length])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out[doc_id, text] = (doc_id, len(data), int(gone.sum()), runs, hashlib.md5(
            np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    return sorted((out[row] for row in rows), key=str)


@pytest.mark.parametrize("most_in_bucket", [60_000, 3])
def test_repeated_strings_as_in_a_direct_search(table, odd_rows, most_in_bucket):
    rows = [*odd_rows, *((20 + i, prose(90 + i, 3) + prose(80, 30) + prose(70 + i, 3)) for i in range(12))]
    found = remove_repeated_strings(table(rows), "source", most_in_bucket=most_in_bucket).collect()
    assert {r.source for r in found} == {"made-up"}
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.md5(r.kept).hexdigest()) for r in found),
                  key=str) == without_repeated_strings(rows, 100)


def test_text_keeps_characters_that_a_span_cuts(table):
    shared = "é" * 60
    found = {r.doc_id: r for r in remove_repeated_strings(table([(1, "a" + shared), (2, "b" + shared)])).collect()}
    assert found[2].kept.decode() == found[2].text == "b"


def test_empty_tables(table):
    none = table([(1, "x")]).where("doc_id = 2")
    assert remove_repeated_words(none).count() == remove_repeated_strings(none).count() == 0


def test_equal_windows_name_equal_parts():
    rng = np.random.default_rng(0)
    shared = rng.integers(1, 1 << 62, 50).astype(np.uint64)
    one, two = (np.concatenate([rng.integers(1, 1 << 62, n).astype(np.uint64), shared]) for n in (13, 31))
    for window, part in ((50, 12), (35, 9)):
        marks = []
        for codes, before in ((one, 13), (two, 31)):
            (places, first, last), _ = named_parts(codes, np.array([len(codes)]), window, part)
            own = (first <= before) & (before <= last)
            marks.append((places[own] - before).tolist())
        assert marks[0] == marks[1] and len(marks[0]) == 1
    assert window_hashes(one, 7)[20] == window_hashes(one[20:27], 7)[0]


def test_joined_spans():
    assert joined_spans(np.array([[5, 9], [0, 3], [3, 4], [6, 7]])).tolist() == [[0, 4], [5, 9]]
    assert joined_spans(np.zeros((0, 2), np.int64)).tolist() == []
