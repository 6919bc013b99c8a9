import zlib

import numpy as np
import pyarrow as pa
import pytest

from cytoweave.llm import language_id, queries
from cytoweave.llm.language_id import (
    NgramFeatures,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_frame,
    frame,
    make_random_text,
)
from tests.support import collect_sorted_tuples

GREEK_LETTERS = "αβγδεζηθ"


def make_examples_frame(spark, rows):
    return frame(spark, rows, lang="string", text="string")


def test_labels_edge_case_texts_as_known_language_or_undetermined(spark):
    invalid_examples = [(None, "ignored"), ("mute", None), ("mute", "12 34")]
    rows = [
        ("latin", make_random_text(0, 300)),
        ("greek", make_random_text(1, 300, GREEK_LETTERS)),
        *invalid_examples,
    ]
    model = train_language_model(make_examples_frame(spark, rows))
    assert model.languages == ("greek", "latin")
    latin_then_greek = make_random_text(2, 12_000) + make_random_text(
        3, 30_000, GREEK_LETTERS
    )
    extra_rows = [
        (20, make_random_text(4, 5, GREEK_LETTERS).upper()),
        (21, "1 + 2 = 3 € 😀"),
        (22, latin_then_greek),
    ]
    docs_df = make_documents_frame(spark, EDGE_CASE_ROWS + extra_rows)
    predictions_df = identify_languages(docs_df, model)
    rows = collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    assert len(rows) == len(EDGE_CASE_ROWS) + 3 and all(
        0.5 <= score <= 1 for _, label, score in rows if label != "und"
    )
    assert [row for row in rows if row[1] == "und"] == [
        (doc_id, "und", 0) for doc_id in (1, 2, 3, 21)
    ]
    assert {row[:2] for row in rows} >= {
        (5, "latin"),
        (None, "latin"),
        (20, "greek"),
        (22, "greek"),
    }
    assert_columns_preserved(predictions_df, "score")


def test_scores_match_naive_bayes_posteriors(spark):
    model = train_language_model(
        make_examples_frame(spark, [("x", "aab"), ("y", "b"), ("y", "b")]),
        NgramFeatures(1, 20),
        1e-9,
    )
    # Counting the leading space, x has unigrams {" ": 1, a: 2, b: 1}; y has {" ": 2, b: 2} and twice the prior.
    odds = (1 / 3 * 1 / 4 * 1 / 4) / (2 / 3 * 1 / 2 * 1 / 2)
    assert model.predict(pa.array([b"B"])).to_pylist() == [
        {"lang_pred": "y", "score": pytest.approx(1 / (1 + odds))}
    ]


def test_long_texts_in_mixed_or_unseen_languages_score_lower(spark):
    rows = [
        ("latin", make_random_text(0, 300, "abcdefgh")),
        ("greek", make_random_text(1, 300, GREEK_LETTERS)),
    ]
    model = train_language_model(make_examples_frame(spark, rows))
    greek_text = make_random_text(2, 5000, GREEK_LETTERS)
    cyrillic_text = make_random_text(3, 5000, "абвгдежз")
    texts = pa.array(
        [
            text.encode()
            for text in (
                greek_text,
                greek_text + make_random_text(4, 5000, "abcdefgh"),
                cyrillic_text,
            )
        ]
    )
    greek_score, *other_scores = model.predict(texts).field("score").to_pylist()
    assert greek_score > 0.99 and max(other_scores) < 0.8


def test_ngrams_are_independent_of_block_size(monkeypatch):
    def extract_ngrams():
        texts = pa.array([b"", make_random_text(0).encode(), b"ab"])
        return np.hstack(
            [buckets for *_, buckets in NgramFeatures().sparse_blocks(texts)]
        )

    expected = extract_ngrams()
    monkeypatch.setattr(language_id, "_BLOCK_CHARS", 7)
    assert np.array_equal(extract_ngrams(), expected)


def test_breaks_ties_alphabetically_and_handles_empty_inputs(spark):
    docs_df = make_documents_frame(spark, [(1, "text")])
    tied_examples_df = make_examples_frame(spark, [("b", "same"), ("a", "same")])
    assert collect_sorted_tuples(
        identify_languages(docs_df, train_language_model(tied_examples_df)),
        "lang_pred",
        "score",
    ) == [("a", 0.5)]
    empty_model = train_language_model(make_examples_frame(spark, []))
    assert collect_sorted_tuples(
        identify_languages(docs_df, empty_model), "lang_pred", "score"
    ) == [("und", 0)]
    assert (
        collect_sorted_tuples(
            identify_languages(make_documents_frame(spark, []), empty_model)
        )
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, tables, corpus):
    ground_truth = dict(corpus.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = collect_sorted_tuples(queries.predicted_languages(spark, tables.folder))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in sorted(ground_truth)
    ]
    eval_pairs = [
        (ground_truth[doc_id], label)
        for doc_id, held_out, label, _ in rows
        if held_out and label != "und"
    ]
    assert np.mean([lang == label for lang, label in eval_pairs if lang]) >= 0.97
