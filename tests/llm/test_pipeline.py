"""The corpus pipeline end to end on made-up documents."""

import corpus_pipeline
from aeroload.llm.staging import staged
from tests.llm.conftest import prose


def test_stages_on_odd_rows(spark, table, odd_rows, scratch):
    leak = prose(500, 40)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    copy = prose(501, 300)
    rows = [*odd_rows, *((100 + i, prose(600 + i, 90)) for i in range(20)), (200, copy), (201, copy + " end"),
            (202, prose(502, 90) + " " + leak)]
    docs, kept = table(rows).drop("n_words"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, scratch), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    good, single, cut, clean = kept
    assert {*range(100, 120), 200, 201, 202} <= good and not good & {1, 2, 3, 4, 9}
    assert 200 in single and 201 not in single and cut == single and clean == single - {202}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == clean


def test_rows_without_an_id_or_with_one_id_are_judged_by_themselves(spark, table, scratch):
    leak, copy = prose(700, 40), prose(701, 300)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [(None, prose(702, 90)), (None, prose(703, 90)), (5, prose(704, 90))]
    docs = table([*clean, (None, prose(705, 50) + " " + leak), (5, leak)]).drop("n_words")
    texts = lambda found: sorted(row.text for row in found.collect())
    assert texts(corpus_pipeline.drop_leaks(spark, docs, scratch)) == sorted(text for _, text in clean)
    docs = table([*clean, (7, copy), (None, copy + " end"), (5, prose(706, 90))]).drop("n_words")
    assert texts(corpus_pipeline.keep_one_of_each_group(spark, docs, scratch)) == \
        sorted([*(text for _, text in clean), copy, prose(706, 90)])
