from collections import Counter

import pyarrow as pa

from cytoweave.llm import queries, sql
from cytoweave.llm.line_dedup import drop_common_lines
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_frame,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def test_drops_lines_that_reach_document_frequency_threshold(spark):
    cases = [
        (1, "Menu\nfirst\n\nMENU \r", ("first\n", 4, 2)),
        (2, "\tmenu\n\nÉ\ntwice\ntwice\ntwice", ("\nÉ\ntwice\ntwice\ntwice", 6, 1)),
        (None, "menu", ("", 1, 1)),
        (4, "é\n\ntwice", ("é\n\ntwice", 3, 0)),
        (4, "é\n\ntwice", ("é\n\ntwice", 3, 0)),
        (4, "é", ("é", 1, 0)),
    ]
    cleaned_df = drop_common_lines(
        make_documents_frame(spark, [case[:2] for case in cases]), min_documents=3
    )
    actual = collect_sorted_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_dropped")
    assert Counter(actual) == Counter(
        (doc_id, *expected) for doc_id, _, expected in cases
    )
    assert_columns_preserved(cleaned_df, "n_lines")


def test_handles_edge_case_rows_and_large_line_counts(spark):
    extra_rows = [(20, "\n".join(f"same\n{i}" for i in range(30_000))), (21, "same")]
    actual = collect_sorted_tuples(
        drop_common_lines(
            make_documents_frame(spark, EDGE_CASE_ROWS + extra_rows), min_documents=2
        ),
        "doc_id",
        "text",
    )
    cleaned_rows = [(20, "\n".join(map(str, range(30_000)))), (21, "")]
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + cleaned_rows
    assert Counter(actual) == Counter(expected)
    assert (
        collect_sorted_tuples(drop_common_lines(make_documents_frame(spark, []))) == []
    )


def test_matches_reference_sql_on_sample_data(spark, tables, corpus):
    expected = pa.table(corpus.sql(sql.COMMON_LINE_REMOVAL))
    assert_same_rows(
        queries.common_line_removal(spark, tables.folder).toArrow(), expected
    )
