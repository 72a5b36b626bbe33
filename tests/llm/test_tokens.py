import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroload.llm import tokens
from aeroload.llm.packing import pack_documents, piece_lengths
from aeroload.llm.token_counts import default_tokenizer, token_count
from aeroload.llm.tokens import LONG_TEXT, id_encoder, segments, token_counter
from tests.llm.conftest import prose

ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "\n a\tb \n", "x ▁ y▁z ▁", "it's they'll", "<|endoftext|> a<|endoftext|>b",
       "<s> </s>", "日本語 テキスト é ﬁ", "a\x01 b \x01", "\x1c a 　 b\xa0c", "ab " * 3000, "z" * 3000]


def ids_of_library(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_ids_and_counts_equal_those_of_the_libraries():
    import sentencepiece
    encode = id_encoder(default_tokenizer("byte_bpe_50k.json"))
    assert [encode(text).tolist() for text in ODD] == ids_of_library(ODD)
    model = default_tokenizer("piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    assert token_counter(model)(ODD) == [len(whole.encode(text)) for text in ODD]
    words = default_tokenizer("word_bpe_49k.json")
    other = Tokenizer.from_file(words)
    assert token_counter(words)(ODD) == [len(other.encode(text, add_special_tokens=False).ids) for text in ODD]


def test_remembered_words_take_bounded_memory(monkeypatch):
    counter = token_counter(default_tokenizer("piece_bpe_32k.model"))
    texts = [prose(i, 50) + "字" * 3000 for i in range(20)]
    expected = counter(texts)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 10_000)
    assert [counter([text])[0] for text in texts] == expected and len(counter.known) <= 50


def test_long_texts_are_cut_where_tokens_end():
    text = prose(1, LONG_TEXT // 5)
    assert len(list(segments(text))) > 1 and "".join(segments(text)) == text
    assert id_encoder(default_tokenizer("byte_bpe_50k.json"))(text).tolist() == ids_of_library([text])[0]


def test_counts_of_odd_rows(table, odd_rows):
    path = default_tokenizer("byte_bpe_50k.json")
    counted = table(odd_rows).select("doc_id", token_count("text", path).alias("n")).collect()
    expected = [(i, len(ids)) for (i, _), ids in zip(odd_rows, ids_of_library([t or "" for _, t in odd_rows]))]
    assert sorted(map(tuple, counted), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("capacity", [1024, 256])
def test_packing_holds_every_id_once_with_little_padding(table, odd_rows, capacity):
    rows = [(i, text) for i, text in odd_rows if i is not None and (i, text) != (6, odd_rows[6][1])]
    pieces = pack_documents(table(rows).repartition(3), default_tokenizer("byte_bpe_50k.json"), capacity).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    expected = dict(zip((i for i, _ in rows), ids_of_library([t or "" for _, t in rows])))
    assert {i: sum((ids for _, ids, _ in sorted(found)), []) for i, found in texts.items()} == \
        {i: ids + [0] for i, ids in expected.items()}
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= capacity
    tokens = sum(p.length for p in pieces)
    assert len(sequences) * capacity - tokens < 2 * capacity + 0.02 * tokens


def test_piece_lengths_cover_every_length():
    for tokens in range(1, 2100):
        lengths = piece_lengths(tokens, 1024)
        assert sum(lengths) == tokens and max(lengths) <= 1024 and (min(lengths) >= 16 or tokens % 1024 < 16)


def test_packing_an_empty_table(table):
    assert pack_documents(table([(1, "x")]).where("doc_id = 2"), default_tokenizer("byte_bpe_50k.json")).count() == 0
