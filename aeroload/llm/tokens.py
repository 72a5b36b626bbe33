"""Tokenizer encoding for Arrow functions: ids of one text, or token counts of a batch.

Long texts are cut where no token can span the cut: before a single space that
has visible characters on both sides. Counting goes further and cuts a text into
words, so that each distinct word of a batch is encoded once.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

LONG_TEXT = 200_000
#: Memory for words that are remembered, and what one takes beside its letters (bytes, about).
CACHE_BYTES, ENTRY_BYTES = 128 << 20, 150
CUT = re.compile(r"(?<=\S) (?=\S)")
#: The published pre-tokenisation pattern of byte-level BPE tokenizers of this family.
BYTE_LEVEL_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def segments(text: str, most: int = LONG_TEXT) -> Iterator[str]:
    """The text in order, cut at safe places after about ``most`` characters each.

    Segments after the first start with the space of their cut. A stretch without
    a safe place stays whole.
    """
    start = 0
    while len(text) - start > most and (cut := CUT.search(text, start + most)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def words_of(text: str) -> list[str]:
    """The text cut at every safe place, without the spaces of the cuts."""
    single_spaces = "  " not in text and text[:1] != " " and text[-1:] != " "
    return text.split(" ") if single_spaces else CUT.split(text)


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in character of each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _by_ranks(spec: dict) -> Callable[[str], np.ndarray] | None:
    """The same encoding by merge ranks, several times faster, where ids follow the order of merges."""
    import tiktoken

    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and spec.get("normalizer") is None and before.get("type") == "ByteLevel"
             and before.get("use_regex", True) and not before.get("add_prefix_space")
             and not model.get("ignore_merges") and not model.get("dropout"))
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    alphabet = _byte_alphabet()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in vocab.items() if token not in special}
    encoding = tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


@cache
def id_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Encoder of a ``tokenizers`` file: a text to its ids, without added special tokens."""
    with open(path, encoding="utf-8") as file:
        encode = _by_ranks(json.load(file))
    if encode is not None:
        return lambda text: np.concatenate([encode(part) for part in segments(text)]).astype("<u4", copy=False)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


def _splits_at_spaces(processor) -> bool:
    """Whether a sentencepiece model keeps all white space and has no piece that spans a word's start."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(processor.serialized_model_proto())
    rules = model.normalizer_spec
    kinds = {p.type for p in model.pieces}
    return (not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
            and rules.escape_whitespaces and not model.trainer_spec.treat_whitespace_as_suffix
            and model.trainer_spec.model_type == 2 and 4 not in kinds and 6 in kinds  # no user-defined pieces, but bytes
            and not any(re.search("[^▁]▁|.\x01|\x01.", p.piece) for p in model.pieces))


@cache
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counter of the tokens of each text by a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file."""
    if path.endswith(".json"):
        encode = id_encoder(path)
        return lambda texts: [len(encode(text)) for text in texts]
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    if not _splits_at_spaces(processor):
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    return WordCounter(processor)


class WordCounter:
    """Counts a text's tokens as the sum over its words, each distinct word encoded once.

    The model puts a space before every text, which stands for the space removed
    by the cut. New words are encoded together, joined by a control character that
    never merges with its neighbours, so the tokens of each can be told apart.
    """

    MARK = "\x01"

    def __init__(self, processor):
        self.processor = processor
        self.known: dict[str, int] = {}
        self.held = 0
        self.mark = processor.encode(self.MARK)[-1]

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w and self.MARK not in w]
        for start in range(0, len(new), 1_000):
            some = new[start:start + 1_000]
            ids = np.array(self.processor.encode(f"{self.MARK} ".join(some) + self.MARK))
            ends = np.flatnonzero(ids == self.mark)
            self.known.update(zip(some, np.diff(ends, prepend=-1) - 1))
        for word in words.difference(new):
            self.known[word] = len(self.processor.encode(word))

    def __call__(self, texts: list[str]) -> list[int]:
        # U+2581 is the model's own sign for a space, so a cut beside it would not be safe.
        split = [words_of(text.replace("▁", " ")) for text in texts]
        if self.held > CACHE_BYTES:
            self.known, self.held = {}, 0
        new = set().union(*split).difference(self.known)
        self.held += sum(map(sys.getsizeof, new)) + ENTRY_BYTES * len(new)
        self.learn(new)
        return [int(sum([self.known[word] for word in words])) for words in split]


def by_size(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``most``; a larger single item stands alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))
