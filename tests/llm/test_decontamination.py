import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cytoweave.llm import queries, sql
from cytoweave.llm.decontamination import (
    redact_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_frame,
    frame,
    make_random_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

# Synthetic benchmark data.
TWELVE_WORD_TEXT = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, TWELVE_WORD_TEXT),
    (9, TWELVE_WORD_TEXT),
    (9, "Süd pole"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]


def make_benchmark_frame(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items, item_id="int64", text="string")


@pytest.mark.parametrize("pass_bytes", [10**6, 400], ids=["one pass", "several passes"])
def test_matches_normalised_ngrams_and_merges_spans(spark, pass_bytes):
    cases = [
        (
            f"Intro: {TWELVE_WORD_TEXT.upper().replace(' ', ', ')}! Outro",
            14,
            12,
            [(1, 13)],
            [9, 10],
        ),
        (TWELVE_WORD_TEXT.removesuffix(" ten eleven twelve"), 9, 0, [], []),
        (TWELVE_WORD_TEXT.replace("six", "sixty"), 12, 0, [], []),
        ("süd_POLE x süd pole süd", 6, 4, [(0, 2), (3, 5)], [9]),
        ("SÜD pole", 2, 0, [], []),
        ("nameless", 1, 1, [(0, 1)], []),
        (None, 0, 0, [], []),
    ]
    docs_df = make_documents_frame(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
    )
    contamination_df = find_contamination(
        docs_df, make_benchmark_frame(spark), pass_bytes=pass_bytes
    )
    rows = collect_sorted_tuples(
        contamination_df, "doc_id", "n_words", "n_hit", "spans", "item_ids"
    )
    assert [row[1:] for row in rows] == [case[1:] for case in cases]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.functions.xxhash64",
        lambda *columns: F.abs(F.hash(*columns) % 2).cast("bigint"),
    )
    docs_df = make_documents_frame(
        spark, [(1, make_random_text(1)), (2, TWELVE_WORD_TEXT)]
    )
    assert collect_sorted_tuples(
        find_contamination(docs_df, make_benchmark_frame(spark)), "doc_id", "n_hit"
    ) == [(1, 0), (2, 12)]


def test_redacts_spans_and_preserves_remaining_text(spark):
    clean_rows = [(3, " Clean. "), (4, None)]
    docs_df = make_documents_frame(
        spark,
        [
            (1, f"  Keep THIS: {TWELVE_WORD_TEXT}. And this, too."),
            (2, "Süd pole"),
            *clean_rows,
        ],
    )
    redacted_df = redact_contaminated_spans(
        docs_df, find_contamination(docs_df, make_benchmark_frame(spark)), gap="[…] "
    )
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == [
        (1, "  Keep THIS: […] And this, too."),
        (2, "[…] "),
        *clean_rows,
    ]
    assert_columns_preserved(redacted_df)


def test_drops_edge_case_rows_only_when_their_text_is_contaminated(spark):
    leaked_texts = [
        make_random_text("unnamed"),
        make_random_text("twice"),
        make_random_text("second"),
        " ".join(make_random_text("long", 60_000).split()[-10:]),
    ]
    docs_df = make_documents_frame(spark, EDGE_CASE_ROWS)
    contamination_df = find_contamination(
        docs_df, make_benchmark_frame(spark, list(enumerate(leaked_texts)))
    )
    assert contamination_df.count() == len(set(EDGE_CASE_ROWS))
    clean_df = drop_contaminated(docs_df, contamination_df)
    assert set(collect_sorted_tuples(clean_df, "doc_id", "text")) == {
        *EDGE_CASE_ROWS[:4],
        EDGE_CASE_ROWS[5],
        (-9, make_random_text("first")),
    }
    assert_columns_preserved(clean_df)


def test_handles_empty_inputs(spark):
    docs_df = make_documents_frame(spark, [(1, TWELVE_WORD_TEXT)])
    assert collect_sorted_tuples(
        find_contamination(docs_df, make_benchmark_frame(spark, [])), "n_words", "n_hit"
    ) == [(12, 0)]
    assert (
        collect_sorted_tuples(
            find_contamination(
                make_documents_frame(spark, []), make_benchmark_frame(spark)
            )
        )
        == []
    )


def test_matches_reference_sql_on_sample_data(spark, tables, corpus):
    expected = pa.table(corpus.sql(sql.BENCHMARK_CONTAMINATION))
    assert_same_rows(
        queries.benchmark_contamination(spark, tables.folder).toArrow(), expected
    )
