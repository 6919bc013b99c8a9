from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cytoweave.llm import quality, queries, sql
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    compute_base_metrics,
    make_documents_frame,
    frame,
    make_random_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples

# Synthetic low-quality texts, each keyed by the only rule it violates.
LOW_QUALITY_TEXTS = {
    "too_few_words": "Much too short.",
    "repeated_passages": make_random_text(1, 20) + " " + make_random_text(1, 20),
    "many_symbols": make_random_text(2).replace(" ", " | "),
    "few_letters": make_random_text(3, letters="0123456789a"),
    "mostly_capitals": make_random_text(4).upper(),
    "odd_word_length": make_random_text(5).replace(" ", "qwertyuiopasdf "),
    "repeated_lines": make_random_text(6)
    + "".join(f"\nMenu.\n{make_random_text(seed, 9)}" for seed in range(20, 26)),
    "few_sentences": make_random_text(7).rstrip("."),
}


def test_metrics_match_reference_on_edge_case_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "a a a a a"),
        (8, "a a a a a a"),
        (9, "a b c d e x a b c d e\nz\n \nz\nz \n \n#<$>"),
    ]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_sorted_tuples(
        quality.evaluate_quality_rules(make_documents_frame(spark, rows)), *columns
    )
    assert Counter(actual) == Counter(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in rows
    )


def test_rules_set_distinct_bits_and_policies_enforce_selected_rules(spark):
    docs_df = make_documents_frame(
        spark, list(enumerate([*LOW_QUALITY_TEXTS.values(), make_random_text(0), None]))
    )
    rule_results_df = quality.evaluate_quality_rules(docs_df)
    assert [
        bitmask
        for _, bitmask in collect_sorted_tuples(
            rule_results_df, "doc_id", "failed_rules"
        )
    ] == [*map(quality.RULE_BITS.get, LOW_QUALITY_TEXTS), 0, 1]
    for policy, first_passing_id in (
        (quality.BASE_POLICY, 2),
        (quality.STANDARD_POLICY, 6),
        (quality.STRICT_POLICY, 8),
    ):
        expected = [(doc_id,) for doc_id in range(first_passing_id, 9)]
        assert (
            collect_sorted_tuples(
                quality.apply_policy(rule_results_df, policy).where("kept"), "doc_id"
            )
            == expected
        )
        assert (
            collect_sorted_tuples(quality.filter_documents(docs_df, policy), "doc_id")
            == expected
        )
    assert_columns_preserved(quality.filter_documents(docs_df))


def test_ablations_and_new_policies_require_only_rule_results(spark):
    rule_results_df = frame(
        spark,
        [(0, 5), (1, 10), (1, 20), (3, 40), (4, 80), (5, 160)],
        failed_rules="int64",
        n_words="int64",
    )
    report = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            quality.ablate_rules(rule_results_df, quality.BASE_POLICY)
        )
    }
    assert report["too_few_words"] == (True, 4, 3, 190) and report[
        "repeated_passages"
    ] == (True, 1, 0, 0)
    assert report["many_symbols"] == (False, 2, 1, 80) and report["few_letters"] == (
        False,
        0,
        0,
        0,
    )

    legacy_results_df = rule_results_df.where("failed_rules < 2").withColumn(
        "checked_rules", lit(quality.BASE_POLICY.mask)
    )
    assert collect_sorted_tuples(
        quality.apply_policy(legacy_results_df), "n_words", "kept"
    ) == [(5, None), (10, False), (20, False)]
    with pytest.raises(ValueError, match="rule"):
        quality.QualityPolicy("typo-1", ("too_few_worlds",))


def test_handles_empty_input(spark):
    docs_df = make_documents_frame(spark, [])
    assert (
        collect_sorted_tuples(quality.filter_documents(docs_df))
        == collect_sorted_tuples(
            quality.ablate_rules(quality.evaluate_quality_rules(docs_df))
        )
        == []
    )


def test_quality_verdicts_match_labels_on_sample_data(spark, tables, corpus):
    results_by_id = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(queries.quality_verdicts(spark, tables.folder))
    }
    match_counts = Counter()
    labelled_docs = corpus.sql(
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)"
    )
    for doc_id, text, label in labelled_docs.fetchall():
        expected_metrics = compute_base_metrics(text)
        base_failed = (
            expected_metrics[0] < 10
            or 100 * expected_metrics[4] > 20 * expected_metrics[0]
        )
        *actual, passed = results_by_id.pop(doc_id)[:7]
        assert actual == [*expected_metrics, base_failed] and not (
            passed and base_failed
        )
        match_counts.update(
            [passed == label] if label is not None and not base_failed else []
        )
    assert not results_by_id and match_counts[False] <= 0.01 * match_counts.total()


def test_failure_bits_match_reference_sql_on_sample_data(spark, tables, corpus):
    expected = pa.table(corpus.sql(sql.QUALITY_VERDICTS))
    assert_same_rows(queries.quality_verdicts(spark, tables.folder).toArrow(), expected)
