"""Sharding, quality rules, leaks, licences and page texts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeroload.llm.decontamination import find_leaks
from aeroload.llm.html import extract_main_text, main_text
from aeroload.llm.licenses import TEMPLATES, full_texts, license_notices, matcher, short_notices
from aeroload.llm.quality import jensen_shannon, rate_quality
from aeroload.llm.sharding import jump_shard, with_slots
from tests.llm.conftest import prose


def test_a_further_shard_takes_rows_only_into_itself(spark):
    shards = spark.range(20_000).select(*[jump_shard("id", n).alias(f"s{n}") for n in (1, 8, 9, 40)]).toPandas()
    assert set(shards.s1) == {0}
    moved = shards[shards.s8 != shards.s9]
    assert set(moved.s9) == {8} and abs(len(moved) / 20_000 - 1 / 9) < 0.02
    assert shards.groupby("s40").size().between(350, 650).all() and shards.s40.nunique() == 40
    assert spark.sql("SELECT CAST(NULL AS LONG) k").select(jump_shard("k", 8)).first()[0] in range(8)


def test_slots_have_no_gaps_even_in_a_hot_group(spark):
    rows = spark.range(0, 3000, 1, 7).selectExpr("id", "IF(id % 3 = 0, NULL, IF(id % 3 = 1, 1, id % 11)) AS shard")
    for _, group in with_slots(rows, "shard", ["id"]).toPandas().groupby("shard", dropna=False):
        assert sorted(group.slot) == list(range(len(group)))


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    triples = list(zip(words, words[1:], words[2:]))
    counts = Counter(triples)
    again = {i + k for i, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(again))


def test_quality_measures_and_verdicts(table, odd_rows):
    # Made-up sentences; the last two are the kind of text the rules are for.
    good = [(100 + i, ("The " + prose(200 + i, 9) + " of the, and to " + prose(300 + i, 9) + ". ") * 1 +
             prose(400 + i, 60)) for i in range(30)]
    many = " ".join(f"{w} {w} {w}" for w in prose(7, 200).split())
    rows = [*odd_rows, *good, (200, " $$$ ".join(prose(8, 90).split())), (201, prose(9, 90).upper()), (202, many)]
    found = rate_quality(table(rows)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(((r.doc_id, *(r[n] for n in names)) for r in found), key=str) == \
        sorted(((i, *plain_measures(text)) for i, text in rows), key=str)
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] for i, _ in good) and not kept[200] and not kept[201] and not kept[1] and not kept[4]
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert rate_quality(table([])).count() == 0


def test_numbers_and_lists_without_common_words_fail(table):
    # Made-up texts: prose with common words, then a text of numbers and a list of words.
    good = [(i, " ".join(f"{a} {b}" for a, b in zip("the of and to a in is that".split() * 30, prose(i, 240).split())))
            for i in range(9)]
    good = [(i, " ".join(text.split()[i:])) for i, text in good]
    rows = [*good, (20, " ".join(str(1000003 * i % 999983) for i in range(500))), (21, prose(30, 486)), (22, prose(31, 110))]
    assert {r.doc_id for r in rate_quality(table(rows)).where("kept").collect()} == set(range(9))


def test_junk_is_no_reference_for_itself(table):
    # Made-up texts, each the only one of its language or without one: symbols, capitals, numbers, then prose.
    texts = {"aa": " $$$ ".join(prose(8, 90).split()), "bb": prose(9, 90).upper(), None: "#*% 12 " * 9 + " $1 ".join(prose(4, 99).split()),
             "cc": " ".join(str(1000003 * i % 999983) for i in range(200)), "dd": prose(5, 90).capitalize() + ".",
             "zh": " ".join("天地玄黃宇宙洪荒"[i % 8:] + "，日月盈昃"[i // 8 % 5:] + chr(0x4e00 + i) for i in range(120))}
    rows = table(list(enumerate(texts.values()))).withColumn("lang", F.get(F.array(*map(F.lit, texts)), F.col("doc_id").cast("int")))
    assert [r.lang for r in rate_quality(rows).where("kept").orderBy("lang").collect()] == ["dd", "zh"]


def test_jensen_shannon(spark):
    row = spark.sql("SELECT array(1D, 0D) a, array(0D, 1D) b, array(0.5D, 0.5D) c")
    got = row.select(jensen_shannon(F.col("a"), F.col("b")), jensen_shannon(F.col("a"), F.col("a")),
                     jensen_shannon(F.col("a"), F.col("c"))).first()
    assert got[0] == 1 and got[1] == 0 and abs(got[2] - 0.5579) < 1e-3


def test_leaks_with_other_numbers_and_names(spark, table, odd_rows):
    # Made-up questions.
    items = spark.createDataFrame([
        (1, "If Alice has 12 apples and gives Bob 5 apples how many apples does Alice have left today"),
        (2, "too short"), (3, None), (4, prose(50, 30))], "item_id long, text string")
    same = "If {} has {} apples and gives {} {} apples how many apples does {} have left today"
    rows = [*odd_rows, (40, "Some words. " + same.format("Carol", 31, "Dave", 7, "Carol") + " and more"),
            (41, same.format("Carol", 31, "Dave", 7, "Erin")), (42, prose(51, 20) + " " + prose(50, 30)),
            (43, " ".join(prose(50, 30).split()[:12])), (None, prose(50, 30))]
    found = {(r.doc_id, r.item_id): r for r in find_leaks(table(rows), items).collect()}
    assert set(found) == {(40, 1), (42, 4), (None, 4)}
    assert found[42, 4].place == 20 and found[42, 4].share == 1
    assert find_leaks(table(rows), items.where("item_id = 9")).count() == 0


def test_leaks_with_more_or_fewer_words(table, spark):
    # Made-up questions.
    words = prose(60, 38).split()
    trip = "we drive from {} to the sea in {} hours and then we walk back to {} along the old road by the river"
    items = spark.createDataFrame([(1, " ".join(words)), (2, trip.format("Paris", "25", "Paris"))],
                                  "item_id long, text string")
    rows = [(1, " ".join([*words[:19], "added", *words[19:]])), (2, " ".join(words[:19] + words[20:])),
            (3, trip.format("New York", "twenty five", "New York")), (4, trip.format("New York", "9", "Los Angeles")),
            (5, " ".join(words[:19]))]
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(rows), items).collect()} == {(1, 1), (2, 1), (3, 2)}


def test_leaks_with_other_names_at_sentence_starts(table, spark):
    # A made-up question.
    text = ("{0} has 5 red marbles and 3 blue ones. {0} gives 2 marbles to {1}. {1} loses 1 of them. "
            "How many does {0} have left?")
    items = spark.createDataFrame([(1, text.format("Tom", "Ann"))], "item_id long, text string")
    rows = [(1, text.format("Tom", "Ann")), (2, "Some text. " + text.format("Mary", "Peter") + " The end."),
            (3, "Question " + text.format("Los Angeles", "Peter") + " Answer"), (4, text.format("Tom", "Ann")[:50])]
    assert {r.doc_id for r in find_leaks(table(rows), items).collect()} == {1, 2, 3}


def test_leaks_where_values_coincide_or_many_words_are_added(table, spark):
    items = spark.createDataFrame([
        (1, "A shop sells pens for $2 each and books for $3 each, so how much would both of them cost"),
        (2, "A car drives 60 miles in 2 hours and a train drives the same way in 5 hours, which one was faster there"),
        (3, prose(70, 40))], "item_id long, text string")
    words = prose(70, 40).split()
    rows = [(1, "A shop sells pens for $2 each and books for $2 each, so how much would both of them cost"),
            (2, "A car drives 60 miles in 60 hours and a train drives the same way in 60 hours, which one was faster there"),
            (3, " ".join(words[:20] + prose(71, 25).split() + words[20:]))]
    assert {(r.doc_id, r.item_id) for r in find_leaks(table(rows), items).collect()} == {(1, 1), (2, 2), (3, 3)}


def test_leaks_equal_a_comparison_of_all_pairs(table, spark):
    import random

    import pyarrow as pa
    from aeroload.llm.decontamination import FEWEST_WINDOWS, _windows, best_match
    rng = random.Random(9)
    opening = prose(80, 14)
    items = [(i, f"{opening} {prose(100 + i, rng.randint(10, 24))}") for i in range(25)]
    docs = []
    for i in range(60):
        words = rng.choice(items)[1].split()
        start = rng.randrange(len(words))
        docs.append((i, f"{prose(200 + i, 9)} {' '.join(words[start // 2:start // 2 + rng.randint(8, 30)])} {prose(300 + i, 9)}"))
    docs.append((60, opening))
    batch = lambda rows: [pa.RecordBatch.from_pydict({"id": [i for i, _ in rows], "text": [text for _, text in rows]})]
    cut = lambda rows, sizes: [row for out in _windows(8, None, sizes)(iter(batch(rows))) for row in out.to_pylist()]
    expected = set()
    for item_id, text in items:
        own = cut([(item_id, text)], None)
        assert own[0]["windows"] >= FEWEST_WINDOWS
        for doc_id, other in docs:
            matches = [{"shift": d["at"] - w["at"], "place": d["place"] - w["place"], "windows": [w["at"]], "slots": []}
                       for w in own for d in cut([(doc_id, other)], frozenset()) if d["hash"] == w["hash"]]
            best = best_match(matches, own[0]["windows"])
            if best and 2 * best["n_windows"] >= own[0]["windows"]:
                expected.add((doc_id, item_id))
    found = find_leaks(table(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert len(expected) > 10 and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_leaks_of_short_items_and_of_many_numbers(table, spark):
    # Made-up questions.
    numbers = "Sort the numbers 12, 5, 9, 33, 7, 18, 21, 4, 60 and 2 in ascending order"
    items = spark.createDataFrame([(1, numbers), (2, "Name the largest planet."), (3, "2 + 2 = ?"), (4, " ")],
                                  "item_id long, text string")
    rows = [(1, f"Exercise: {numbers.lower()}. Then rest."), (2, numbers.replace("33", "34")), (3, "name the largest planet"),
            (4, "name the largest red planet"), (5, "so 2 + 2 = ? is easy"), (6, "2 - 2 = ?"), (7, "name the largest"),
            (8, "the largest planet")]
    found = find_leaks(table(rows), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (5, 3)} and {r.share for r in found} == {1}
    assert {r.doc_id: r.place for r in found} == {1: 1, 3: 0, 5: 1}


def test_licence_notices(table, odd_rows):
    texts = {50 + i: f"{prose(i, 30)}\n{notice.upper()}\n{prose(i + 99, 5)}" for i, (_, notice) in enumerate(TEMPLATES)}
    wrapped = next(t for n, t in TEMPLATES if t.startswith("Permission")).replace(", ", ",\n")
    rows = [*odd_rows, *texts.items(), (990, f"{prose(1, 9)}\n\n{wrapped}\n\n{prose(2, 9)}"),
            (991, "the rights of all were reserved for the few"), (992, "Released under the MIT License")]
    found = {r.doc_id: r.n for r in table(rows).select("doc_id", license_notices("text").alias("n")).collect()}
    for i, (name, notice) in enumerate(TEMPLATES):
        assert [n.license for n in found[50 + i]] == [name]
        start = found[50 + i][0].start
        assert texts[50 + i][start:start + found[50 + i][0].length] == notice.upper()
    assert {n.license for n in found[990]} == {n.license for n in found[992]} == {"MIT"}
    assert not found[991] and not any(found[i] for i, _ in odd_rows)


def test_licence_notices_inside_lines_and_of_similar_licences(table):
    gpl = next(t for n, t in TEMPLATES if n == "GPL-2.0" and t.startswith("This program"))
    bsd = next(t for n, t in TEMPLATES if n == "BSD-3-Clause" and t.startswith("Redistribution"))
    full = dict(full_texts())
    rows = [("MIT", "This package is released under the MIT License. See the file LICENSE for details."), ("GPL-2.0", gpl),
            ("LGPL-2.1", gpl.replace("GNU", "GNU Lesser").replace("version 2", "version 2.1")), ("BSD-3-Clause", bsd),
            ("BSD-2-Clause", bsd[:bsd.index(" 3. ")]), *full.items()]
    texts = [(i, f"{prose(i, 20)} {text} {prose(i + 50, 20)}") for i, (_, text) in enumerate(rows)]
    found = {r.doc_id: r.n for r in table(texts).select("doc_id", license_notices("text").alias("n")).collect()}
    assert [(name, {n.license for n in found[i]}) for i, (name, _) in enumerate(rows)] == [(name, {name}) for name, _ in rows]


@pytest.mark.parametrize("notice, names", [
    ("Released under the terms of the MIT License.", {"MIT"}), ("MIT License", {"MIT"}), ("MIT licensed", {"MIT"}),
    ("Licensed under GPLv3", {"GPL-3.0"}), ("SPDX-License-Identifier: Apache-2.0", {"Apache-2.0"}),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", {"MIT", "Apache-2.0"}), ("CC BY-SA 3.0", {"CC-BY-SA-3.0"}),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", {"LGPL-2.1"}), ("the GNU GPL, version 2 or later", {"GPL-2.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ("Creative Commons Attribution-NonCommercial-NoDerivs", set()), ("a 3-clause BSD licence", {"BSD-3-Clause"}),
    ("GNU Lesser General Public License (LGPL) version 3", {"LGPL-3.0"}), ("Er kam mit Lizenz, general public 2.0", set()),
    ("The Apache helicopter 2.0 and the public license office", set()), ("", set()),
])
def test_short_licence_notices(notice, names):
    find = matcher(TEMPLATES + short_notices() + full_texts(), 0.8)
    for text in (notice, f"{prose(1, 9)} {notice}\n{prose(2, 9)}"):
        assert {found["license"] for found in find(text)} == names


def test_licence_scan_agrees_with_comparing_every_passage():
    # Made-up templates and texts of few words, so that many passages are nearly equal.
    import random
    rng = random.Random(5)
    line = lambda n: " ".join(rng.choice("alpha beta gamma delta") for _ in range(n))
    templates = tuple((f"T{i}", line(n)) for i, n in enumerate((2, 5, 8, 12, 30)))
    find, bigrams = matcher(templates, 0.8), lambda words: Counter(zip(words, words[1:]))
    for n in [*range(0, 40), 200]:
        words, best = line(n).split(), set()
        for name, template in templates:
            size, pairs = len(template.split()), bigrams(template.split())
            for start in range(len(words)):
                here = bigrams(words[start:start + size])
                if here and 2 * (here & pairs).total() >= 0.8 * (here.total() + pairs.total()) and here.total() == pairs.total():
                    best.add(name)
        found = {one["license"] for one in find(" ".join(words))}
        assert found <= best and bool(found) == bool(best)


PROSE = "The cat sat on the mat and it was of the best quality for a cat to sit in that place."


def test_main_text_without_page_furniture():
    # A made-up page without an article element.
    page = f"""<html><head><title>T</title><style>p {{}}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><ul class=menu><li><a href=x>Home</a></ul><div id="cookie-notice">{PROSE}</div>
      <div class="content"><h2>Cats &amp; mats</h2><p>Short.</p><!-- <p>gone</p> --><p>{PROSE}<br>More&nbsp; text</p></div>
      <aside><p>{PROSE}</p></aside><section id="comments"><article><p>{PROSE}</p></article></section>
      <script>if (a<b) x = "</p>"</script><form>{PROSE}</form><footer>&copy; 2020</footer></body>"""
    assert extract_main_text(page) == f"Cats & mats Short. {PROSE} More text"


def test_an_article_is_kept_whole():
    page = ("<nav><a href=a>A</a></nav><article><header><h1>Title</h1></header><p>Of.<p><b>Bold</b>face</p>"
            "<div class='ad banner'>Buy</div><p>&lt;tag&gt;</article><p>tail")
    assert extract_main_text(page) == "Title Of. Boldface <tag>"


def test_long_attribute_values_are_no_page_text():
    inner = f"<p class='ad hidden'>{PROSE}</p>" * 100
    page = f"""<article><p data-html="{inner}">{PROSE}</p><div data-html="{inner}" class="ad">Buy</div>
      <p title="a"">{PROSE}</p><p title="b">End</p></article>"""
    assert extract_main_text(page) == f"{PROSE} {PROSE} End"


def test_odd_pages(spark):
    pages = ["", None, "<", "plain", "<p", "<div>" * 3000 + PROSE, "<a \"" * 3000, "<script>never closed"]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    found = {r.page_id: r.text for r in rows.select("page_id", main_text("html").alias("text")).collect()}
    assert found[0] == found[1] == found[7] == "" and found[3] == "plain" and found[5] == PROSE


@pytest.mark.parametrize("page, expected", [
    (f'<div class="content-sidebar"><p>{PROSE}</p></div>', PROSE),
    (f'<article><p class="ad">Buy<p>{PROSE}</article>', PROSE),
    (f"<main><p>{PROSE}</p><article><p>teaser</p></article></main>", f"{PROSE} teaser"),
    (f"<div><p>{PROSE}</p></div><article><p>teaser</p></article>", f"{PROSE} teaser"),
    (f"<article><p>{PROSE}</p><ul><li><a>Source one</a></li><li>Second item</li></ul></article>",
     f"{PROSE} Source one Second item"),
    (f"<article><p>{PROSE}</p></article><article><h2>Other</h2><p>More</p></article>", f"{PROSE} Other More"),
    (f'<div class="ad">{PROSE}</div><article><p>A short story.</p></article>', "A short story."),
    ("", ""), ("<nav>Menu</nav>", ""),
])
def test_hints_of_the_layout_do_not_hide_the_article(page, expected):
    assert extract_main_text(page) == expected


@pytest.mark.parametrize("part", ["<!", "<a", "<b class=x>", "<p class=x><b class=y>", "<script>", "<!--", '<a b="'])
def test_time_grows_with_the_page_only(part):
    import time
    started = time.process_time()
    extract_main_text(part * 20_000 + "</div>" * 20_000)
    assert time.process_time() - started < 3
