"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_language_stage_keeps_texts_when_none_is_labelled(spark):
    docs = spark.createDataFrame([(1, "a clean text", None), (2, "漢字", None), (3, "12 - 34", None), (4, "", None), (5, None, None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_readable(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [1, 2]


def test_near_duplicates_are_decided_by_id_and_text(spark):
    def text(name: str) -> str:
        return " ".join(f"{name}{i}" for i in range(30))

    rows = [(1, text("a")), (2, text("b")), (2, text("b")), (3, text("a")), (3, text("c")), (4, text("d")), (None, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select("text", "doc_id")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(row.doc_id, row.text) for row in kept.collect()]
    assert sorted(t for _, t in found) == [text(name) for name in "abcde"]
    assert {(2, text("b")), (3, text("c")), (4, text("d")), (None, text("e"))} < set(found)


def test_the_whole_pipeline_on_small_and_empty_tables(spark, tmp_path):
    # Made-up prose: two copies, one text without spaces, one that is too short.
    def prose(name: str, words: int) -> str:
        return " ".join(f"{name}{chr(97 + i % 23)}{chr(97 + i // 23)}" for i in range(words))

    texts = [prose("river", 300), prose("river", 300), prose("mountain", 3_000), "今年春天我们在河边种了许多树，孩子们每天放学以后都去给它们浇水。", "short", None]
    docs = spark.createDataFrame([(i, text, "en" if i != 3 else "zh") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    for name, table, expected in (("small", docs, {0, 2, 3}), ("empty", docs.limit(0), set())):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        pieces = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        assert {row.doc_id for row in pieces} == expected
        assert all(row.offset + row.length <= 2_048 for row in pieces)
