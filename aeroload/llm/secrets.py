"""Secrets in texts: credentials by their form, and other random strings by two Markov models of characters.

Passwords and keys that follow a telling name, access key ids and long hexadecimal strings have a
fixed form. Other long strings are judged by how well two first-order Markov models
of their characters explain them: one of random strings, one of ordinary identifiers
such as names in code, paths, long words and numbers. Both are trained from labelled samples.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.quality import COMMON_WORDS
from aeroload.llm.staging import read_table

SPANS = "array<struct<kind: string, start: long, end: long>>"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.ASCII | re.IGNORECASE)
SEPARATOR = re.compile("[:=]")
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{12,}")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
LEAST_ASSIGNED = 8
#: Strings that may be secrets without a telling name or form.
LONG_STRING = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: How much likelier (natural logarithm) a string must be as a random one: a million times, as secrets are rare.
LEAST_RATIO = 14.0

#: Words that names in code and paths are made of, besides the common words of languages.
NAME_WORDS = ("get set is has add remove create update delete find list item items count index name value key data file "
              "path user id type size length width height color text html style class object array string number "
              "error message request response server client service manager handler controller view model test config "
              "option default event click button input output image page link header content main static assets script "
              "public private build version release source target start end time date year month day first last next "
              "previous total result return function method parameter state status connection session account payment "
              "order product category search query filter table column row database information application "
              "international development management environment university community government organization tcp udp http https ssl tls "
              "ipv4 ipv6 recv send port host url uri api xml json css sql max min num len src dst cfg tmp log env lib opt "
              "info sys posix huge mb kb").split()
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")


def labelled_samples(n: int = 20_000, seed: int = 11) -> list[tuple[str, bool]]:
    """``n`` random strings (True) and ``n`` ordinary identifiers (False), made by rule.

    Random strings draw every character evenly from one of the alphabets that keys are written
    in. Ordinary ones join words in the usual ways, or are numbers, dates and drawn lines.
    """
    rng = random.Random(seed)
    vocabulary = NAME_WORDS * 2 + [w for listed in COMMON_WORDS.values() for w in listed.split() if w.isascii()]

    def ordinary() -> str:
        form, some = rng.randrange(20), rng.choices(vocabulary, k=rng.randint(3, 8))
        if form == 0:
            return "".join(rng.choices("0123456789", k=rng.randint(8, 24)))
        if form == 1:
            return rng.choice("-_=+/") * rng.randint(8, 40)
        if form == 2:
            return f"{rng.choice(some)}-{rng.randint(1990, 2035)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
        if form < 7:
            return some[0] + "".join(map(str.capitalize, some[1:]))
        if form < 11:
            return "_".join(some).upper()
        return ("_", "-", "/", "")[form % 4].join(some) + rng.choice(["", "", str(rng.randint(0, 999))])

    return [("".join(rng.choices(ALPHABETS[i % len(ALPHABETS)], k=rng.randint(16, 64))), True) for i in range(n)] + \
        [(ordinary(), False) for _ in range(n)]


def train(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """Log-likelihood ratio (random to ordinary) of every pair of neighbouring ASCII characters.

    Pairs a model has not seen get half an occurrence each.
    """
    counts = np.full((2, 128, 128), 0.5)
    for text, is_random in samples:
        codes = np.frombuffer(text.encode("ascii"), np.uint8)
        np.add.at(counts[int(is_random)], (codes[:-1], codes[1:]), 1)
    shares = np.log(counts / counts.sum(2, keepdims=True))
    return shares[1] - shares[0]


def log_ratio(text: str, ratios: np.ndarray) -> float:
    """How much likelier an ASCII string is as a random one than as an ordinary identifier."""
    codes = np.frombuffer(text.encode("ascii"), np.uint8)
    return float(ratios[codes[:-1], codes[1:]].sum())


def spans_of(text: str, ratios: np.ndarray) -> list[tuple[str, int, int]]:
    """Secrets of one text as (kind, start, end) in code points, in order of start and kind.

    Random strings that overlap a secret of a fixed form are not listed again.
    """
    found = []
    if SEPARATOR.search(text):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    long_strings = [m.span() for m in LONG_STRING.finditer(text)]
    if long_strings:
        known, at = sorted((start, end) for _, start, end in found), 0
        reach = 0
        for start, end in long_strings:
            while at < len(known) and known[at][0] < end:
                reach = max(reach, known[at][1])
                at += 1
            if reach <= start and log_ratio(text[start:end], ratios) > LEAST_RATIO:
                found.append(("random", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column | str, ratios: np.ndarray | None = None) -> Column:
    """The secrets of a text column as an array of (``kind``, ``start``, ``end``); empty for NULL.

    ``ratios`` is the result of ``train`` on samples of your own; by default the models
    are trained on ``labelled_samples``.
    """
    ratios = train(labelled_samples()) if ratios is None else ratios

    @F.arrow_udf(SPANS)
    def find(texts):
        import pyarrow as pa

        rows = [[dict(zip(("kind", "start", "end"), span)) for span in spans_of(text.as_py(), ratios)] for text in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return find(F.coalesce(text, F.lit("")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of the spans with a fixed form, and all spans.

    Repeated rows are listed each; a NULL text has no secrets.
    """
    found = read_table(spark, source_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
                        F.sha2(_listed(fixed).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
