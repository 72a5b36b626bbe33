"""Licence notices in texts, by similarity of normalised text to licence templates.

Every stretch of a text that is as long as a template is compared with it, so a
notice may stand inside a line or run over several. Versions and the words that
tell licences of one family apart must agree.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroload.llm.staging import read_table

LEAST_DICE = 0.8
NOTICE = "array<struct<license: string, dice: double, start: long, length: long>>"

#: Usual notices by SPDX identifier (or a plain name where there is none).
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License, "
                "or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the "
                "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                "the License, or (at your option) any later version."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                 "GNU Library General Public License as published by the Free Software Foundation; either version"
                 " 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                 "2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version "
                 "3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the "
                 "GNU Affero General Public License as published by the Free Software Foundation, either version "
                 "3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain "
                     "the above copyright notice, this list of conditions and the following disclaimer. 2. "
                     "Redistributions in binary form must reproduce the above copyright notice, this list of "
                     "conditions and the following disclaimer in the documentation and/or other materials provided "
                     "with the distribution."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met: 1. Redistributions of source code must retain "
                     "the above copyright notice, this list of conditions and the following disclaimer. 2. "
                     "Redistributions in binary form must reproduce the above copyright notice, this list of "
                     "conditions and the following disclaimer in the documentation and/or other materials provided "
                     "with the distribution. 3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this software without "
                     "specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    ("proprietary", "All rights reserved."),
)
#: Names that stand for a licence by themselves, in words that no other text is likely to put together.
NAMES = {
    "MIT": "MIT License|MIT licensed|under MIT|MIT or Apache",
    "ISC": "ISC License|ISC licensed|under ISC",
    "Apache-2.0": "Apache License 2.0|Apache License version 2.0|Apache License v2.0|Apache 2.0 License|"
                  "Apache 2.0 licensed|under Apache 2.0|or Apache 2.0",
    "BSD-2-Clause": "BSD 2 Clause|2 Clause BSD|Simplified BSD License|FreeBSD License",
    "BSD-3-Clause": "BSD 3 Clause|3 Clause BSD|New BSD License|Modified BSD License|Revised BSD License",
    "CC0-1.0": "CC0|CC0 1.0",
}
#: Licences told apart by version: short name, full name, versions.
VERSIONED = (
    ("GPL", "GNU General Public License", "2.0 3.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1 3.0"),
    ("AGPL", "GNU Affero General Public License", "3.0"),
    ("MPL", "Mozilla Public License", "1.1 2.0"),
)
CREATIVE_COMMONS = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
CREATIVE_COMMONS_KINDS = "BY BY-SA BY-NC BY-ND BY-NC-SA BY-NC-ND"
CREATIVE_COMMONS_VERSIONS = "1.0 2.0 2.5 3.0 4.0"
WORD = re.compile(r"[^\W_]+")
CLOSING = re.compile(r"[^\w\s]*")
#: What tells one licence from a similar one.
TELLING = re.compile(r"\b(?:mit|apache|gnu|lesser|library general|affero|mozilla|bsd|isc|sa|nc|nd|sharealike|noncommercial|"
                     r"noderivatives|endorse|[^ ]*\d[^ ]*)\b")
#: Longer templates have numbered conditions, so their numbers need not agree.
LONG = 100


def short_notices() -> tuple[tuple[str, str], ...]:
    """Names of licences with their versions, as they stand in one-line notices and SPDX tags."""
    found = [(name, text) for name, texts in NAMES.items() for text in texts.split("|")]
    for short, full, versions in VERSIONED:
        for version in versions.split():
            for number in {version, version.removesuffix(".0")}:
                found += [(f"{short}-{version}", text) for text in (
                    f"{short}v{number}", *(f"{name} {sign}{number}" for name in (short, full, f"{full} {short}")
                                           for sign in ("", "v", "version ")))]
    for kind in CREATIVE_COMMONS_KINDS.split():
        terms = " ".join(CREATIVE_COMMONS[part] for part in kind.split("-"))
        apart = terms.replace("ShareAlike", "Share Alike").replace("NoDerivatives", "No Derivatives")
        for version in CREATIVE_COMMONS_VERSIONS.split():
            found += [(f"CC-{kind}-{version}", f"{name} {version}")
                      for name in {f"CC {kind}", f"Creative Commons {terms}", f"Creative Commons {apart}"}]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in dict(found)]
    return tuple(found + tags)


def full_texts() -> tuple[tuple[str, str], ...]:
    """The long licences in full, by SPDX identifier."""
    return tuple((path.stem, path.read_text(encoding="utf-8"))
                 for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")))


def normalised(text: str) -> list[str]:
    """The words of a text in lower case and one spelling, without punctuation."""
    return WORD.findall(text.lower().replace("licence", "license"))


def bigrams(words: list[str]) -> list[tuple[str, ...]]:
    """Word pairs of a text in order; a single word stands for itself."""
    return list(zip(words, words[1:])) or [tuple(words)]


def telling(words: list[str]) -> set[str]:
    """Family words of a passage, and its numbers if it is short."""
    found = set(TELLING.findall(" ".join(words)))
    return found if len(words) <= LONG else {word for word in found if not any(map(str.isdigit, word))}


def matcher(templates: tuple[tuple[str, str], ...], least: float):
    """Finder of notices: passages with a Dice coefficient of ``least`` or more to a template, the longest first.

    A template is left out early if it is too long for the text to reach ``least``, and compared only where enough
    of its word pairs stand close together.
    """
    known, holders, single = [], {}, False
    for name, words in sorted(((name, normalised(text)) for name, text in templates), key=lambda one: len(one[1])):
        pairs = Counter(bigrams(words))
        single |= len(words) == 1
        for pair in pairs:
            holders.setdefault(pair, []).append(len(known))
        known.append((name, pairs, pairs.total(), len(words), telling(words)))

    sizes = [n for _, _, n, _, _ in known]

    def starts(places: list[int], n: int) -> list[int]:
        """Places from which ``n`` pairs may be similar enough; of a long template only the best of each stretch."""
        found, end = [], 0
        for i, place in enumerate(places):
            while end < len(places) and places[end] < place + n:
                end += 1
            if end - i >= least * n:
                if n > LONG and found and place < found[-1][1] + n:
                    found[-1] = max(found[-1], (end - i, place), key=lambda one: one[0])
                else:
                    found.append((end - i, place))
        return [place for _, place in found]

    def find(text: str) -> list[dict]:
        words = normalised(text)
        fitting = bisect_right(sizes, max(len(words) - 1, 1) / least)
        places: dict[int, list[int]] = {}
        for i, pair in enumerate(zip(words, words[1:])):
            if pair in holders:
                for k in holders[pair]:
                    if k >= fitting:
                        break
                    places.setdefault(k, []).append(i)
        for i, word in enumerate(words if single else ()):
            for k in holders.get((word,), ()):
                places.setdefault(k, []).append(i)
        found = []
        for k, own in places.items():
            name, template, n, size, signs = known[k]
            for start in starts(own, n) if len(own) >= least * n else ():
                passage = words[start:start + size]
                here = Counter(bigrams(passage))
                common = (here & template).total()
                dice = 2 * common / (here.total() + n)
                if dice >= least and telling(passage) == signs:
                    found.append((common, dice, start, start + len(passage), name))
        if not found:
            return []
        spans = [match.span() for match in WORD.finditer(text)]
        if len(spans) != len(words):  # a few letters change their number in lower case
            spans = [match.span() for match in WORD.finditer("".join(c.lower()[0] for c in text))]
        taken, notices = bytearray(len(words)), []
        for _, dice, start, end, name in sorted(found, key=lambda one: (-one[0], -one[1], one[2])):
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                first, last = spans[start][0], CLOSING.match(text, spans[end - 1][1]).end()
                notices.append({"license": name, "dice": dice, "start": first, "length": last - first})
        return sorted(notices, key=lambda notice: notice["start"])

    return find


def license_notices(text: Column | str, templates: tuple[tuple[str, str], ...] | None = None,
                    least: float = LEAST_DICE) -> Column:
    """Notices in a text column: an array of (license, dice, start, length), empty for NULL or none.

    ``start`` and ``length`` are in characters. Text is compared in lower case
    without punctuation. Without ``templates``, the usual notices, names and full texts are looked for.
    """
    templates = templates or TEMPLATES + short_notices() + full_texts()

    @F.arrow_udf(NOTICE)
    def scan(texts):
        import pyarrow as pa

        find = matcher(templates, least)
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                                   ("start", pa.int64()), ("length", pa.int64())]))
        return pa.array([find(text.as_py()) for text in texts], kind)

    return scan(F.coalesce(text, F.lit("")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the licences it names and the notices themselves; repeated rows each have their own."""
    return read_table(spark, source_dir, "documents").select("doc_id", license_notices("text").alias("notices")).select(
        "doc_id", F.array_sort(F.array_distinct(F.col("notices.license"))).alias("licenses"), "notices")
