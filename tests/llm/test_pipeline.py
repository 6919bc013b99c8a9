from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from cytoweave.sources.tables import table_path
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_frame,
    frame,
    make_random_text,
)
from tests.support import collect_sorted_tuples

# Synthetic corpus with one test case for each pipeline stage.
CLEAN_DOCS = [(doc_id, make_random_text(doc_id)) for doc_id in range(100, 180)]
SHARED_PASSAGE_DOCS = [
    (doc_id, f"{make_random_text(doc_id, 200)}\n{make_random_text(-(doc_id // 2))}")
    for doc_id in range(400, 406)
]
TOXIC_DOCS = [
    (doc_id, f"{make_random_text(doc_id)} grumble snarl hiss")
    for doc_id in range(200, 230)
]
SPECIAL_CASE_DOCS = [
    (300, make_random_text(300).replace(" ", " ### ")),
    (301, make_random_text(100).title()),
    (302, make_random_text("long", 60_000) + " and a little more"),
    (303, f"{make_random_text(303)} {make_random_text('exam', 15)}"),
]


def write_tables(spark, data_dir, rows):
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN_DOCS[:50]] + [
        (doc_id, 1, 1) for doc_id, _ in TOXIC_DOCS[:20]
    ]
    tables = {
        "documents": make_documents_frame(spark, rows).withColumn(
            "lang", lit(None).cast("string")
        ),
        "benchmark": frame(
            spark,
            [(0, make_random_text("exam", 15)), (None, None)],
            item_id="int64",
            text="string",
        ),
        "labels": frame(
            spark,
            [*labels, (179, None, None)],
            doc_id="int64",
            quality="int32",
            toxic="int32",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(data_dir, name))


def test_filters_bad_documents_at_each_stage_and_shards_the_rest(spark, tmp_path):
    write_tables(
        spark,
        tmp_path,
        EDGE_CASE_ROWS
        + CLEAN_DOCS
        + SHARED_PASSAGE_DOCS
        + TOXIC_DOCS
        + SPECIAL_CASE_DOCS,
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS, "lang", "slot"]
    assert Counter(collect_sorted_tuples(result_df, "doc_id", "text")) == Counter(
        {*CLEAN_DOCS, *SHARED_PASSAGE_DOCS, EDGE_CASE_ROWS[4], *EDGE_CASE_ROWS[6:]}
    )
    assert set(collect_sorted_tuples(result_df, "key", "`a.b`", "lang")) == {
        ("my key", "my a.b", None)
    }
    assert (
        sorted(Counter(collect_sorted_tuples(result_df, "shard")).values())
        == [2] * 29 + [3] * 11
    )
    shard_by_doc_id = dict(collect_sorted_tuples(result_df, "doc_id", "shard"))
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 1]
        for doc_id, _ in SHARED_PASSAGE_DOCS[::2]
    )


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "shard", "slot"
        )
        == []
    )


def test_restart_skips_completed_stages_unless_input_changes(
    spark, tmp_path, monkeypatch
):
    stage_calls = []

    def make_filter_stage(doc_id):
        def run_stage(spark, docs, sf_dir):
            stage_calls.append(doc_id)
            if stage_calls == [100, 101]:
                raise InterruptedError
            return docs.where(col("doc_id") != doc_id)

        return f"without_{doc_id}", run_stage

    def publish_and_count():
        outputs = corpus_pipeline.publish(spark, str(tmp_path), str(tmp_path / "out"))
        return [output.facts["n_docs"] for output in outputs.values()]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(100), make_filter_stage(101)]
    )
    write_tables(spark, tmp_path, CLEAN_DOCS)
    with pytest.raises(InterruptedError):
        publish_and_count()
    assert publish_and_count() == publish_and_count() == [79, 78] and stage_calls == [
        100,
        101,
        101,
    ]
    new_docs_df = make_documents_frame(spark, TOXIC_DOCS).withColumn("lang", lit("en"))
    new_docs_df.write.mode("append").parquet(table_path(tmp_path, "documents"))
    assert publish_and_count() == [109, 108] and stage_calls[3:] == [100, 101]
