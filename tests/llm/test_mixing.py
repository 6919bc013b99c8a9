from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from cytoweave.llm import queries
from cytoweave.llm.domains import predict_domains, train_domain_classifier
from cytoweave.llm.mixing import fit_rates, plan_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_frame,
    frame,
    make_random_text,
)
from tests.support import collect_sorted_tuples

# Synthetic domains distinguished by a few keywords.
DOMAIN_KEYWORDS = {"news": "said minister", "code": "def return"}


def make_labels_frame(spark, rows):
    return frame(spark, rows, doc_id="int64", domain="string")


def make_domain_corpus():
    domains = {
        doc_id: "code" if doc_id % 4 == 0 else "news" for doc_id in range(100, 300)
    }
    return domains, [
        (doc_id, f"{make_random_text(doc_id, 18)} {DOMAIN_KEYWORDS[domain]}")
        for doc_id, domain in domains.items()
    ]


def make_soft_memberships(spark, posteriors):
    token_counts = np.random.default_rng(0).integers(0, 500, len(posteriors))
    columns = {
        "key": range(len(token_counts)),
        "n_rows": [1] * len(token_counts),
        "n_tokens": token_counts,
    }
    columns["posterior"] = list(posteriors)
    return spark.createDataFrame(pa.table(columns)), token_counts


def test_expected_token_counts_match_targets_with_soft_membership(spark):
    posteriors = np.random.default_rng(1).dirichlet([1, 0.5, 0.5], 3000)
    memberships_df, token_counts = make_soft_memberships(spark, posteriors)
    mixture = fit_rates(
        memberships_df, {"a": 3, "b": 6, "c": 1}, budget=400_000, max_rate=3
    )
    _, rates, copies = np.array(
        collect_sorted_tuples(mixture.draw(), "key", "rate", "n_copies")
    ).T
    assert 0 <= rates.min() < 0.01 and rates.max() <= 3
    assert_allclose(
        rates * token_counts @ posteriors, [120_000, 240_000, 40_000], atol=400
    )
    assert_allclose(mixture.expected, rates * token_counts @ posteriors)
    assert np.abs(copies - rates).max() < 1 and copies.sum() == pytest.approx(
        rates.sum(), rel=0.05
    )


def test_underrepresented_domain_is_sampled_at_max_rate_and_logged(spark, caplog):
    memberships_df, token_counts = make_soft_memberships(spark, np.eye(3)[[0, 0, 0, 1]])
    mixture = fit_rates(
        memberships_df,
        {"a": 1, "scarce": 100, "absent": 1},
        budget=102 * 100,
        max_rate=2,
    )
    assert_allclose(mixture.expected, [100, 2 * token_counts[3], 0], atol=11)
    assert "scarce" in caplog.text and "absent" in caplog.text


def test_unlabelled_documents_are_classified_and_mixed(spark):
    domains, rows = make_domain_corpus()
    label_rows = [
        *list(domains.items())[:120],
        (100, "code"),
        (None, "news"),
        (299, None),
        (298, "other"),
        (9999, "code"),
    ]
    docs_df = make_documents_frame(spark, rows)
    mixture = plan_mixture(
        docs_df, make_labels_frame(spark, label_rows), {"news": 1, "code": 1}
    )
    assert_allclose(mixture.expected, [3000, 3000], rtol=0.01)
    mixed_df = mixture.apply(docs_df)
    domain_counts = Counter(
        domains[doc_id] for (doc_id,) in collect_sorted_tuples(mixed_df, "doc_id")
    )
    assert domain_counts == pytest.approx({"news": 150, "code": 150}, abs=3)
    assert_columns_preserved(mixed_df)


def test_empty_labels_yield_uniform_posteriors_and_preserve_edge_case_rows(spark):
    docs_df = make_documents_frame(spark, EDGE_CASE_ROWS)
    memberships_df = predict_domains(
        docs_df,
        train_domain_classifier(docs_df, make_labels_frame(spark, []), ["a", "b"]),
    )
    rows = collect_sorted_tuples(
        memberships_df, "doc_id", "n_rows", "n_tokens", "posterior"
    )
    assert all(row[3] == [0.5, 0.5] for row in rows)
    assert {row[:3] for row in rows} >= {
        (1, 1, 0),
        (3, 1, 0),
        (5, 1, 60_000),
        (None, 1, 60),
        (2**40, 2, 60),
    }
    assert Counter(
        collect_sorted_tuples(
            fit_rates(memberships_df, {"a": 1, "b": 1}).apply(docs_df), "doc_id", "text"
        )
    ) == Counter(EDGE_CASE_ROWS)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    docs_df = make_documents_frame(spark, [])
    labels_df = make_labels_frame(spark, [(1, "a")])
    assert (
        collect_sorted_tuples(
            plan_mixture(docs_df, labels_df, {"a": 1, "b": 0}).apply(docs_df)
        )
        == []
    )
    for weights in ({}, {"a": 0}, {"a": 1, "b": -1}):
        with pytest.raises(ValueError, match="weight"):
            plan_mixture(docs_df, labels_df, weights)


def test_mixture_matches_domain_weights_on_sample_data(spark, tables, corpus):
    rates = queries.mixing_rates(spark, tables.folder).toPandas().set_index("doc_id")
    assert sorted(rates.index) == sorted(
        corpus.sql("SELECT doc_id FROM documents").df()["doc_id"]
    )
    expected_tokens = (rates["rate"] * rates["n_tokens"]) @ rates.filter(like="p_")
    assert_allclose(
        expected_tokens / expected_tokens.sum(),
        list(queries.DOMAIN_WEIGHTS.values()),
        atol=0.01,
    )


def test_downsamples_held_out_toxic_documents_and_retains_clean_ones(
    spark, tables, corpus
):
    docs_df, labels_df = (
        queries.read_input(spark, tables.folder, table)
        for table in ("documents", "labels")
    )
    rates = dict(
        collect_sorted_tuples(
            queries.training_mixture(docs_df, labels_df.where("doc_id % 3 != 0")).rates,
            "doc_id",
            "rate",
        )
    )
    held_out = corpus.sql(
        "SELECT doc_id, toxic FROM labels WHERE doc_id % 3 = 0 AND quality = 1"
    ).fetchall()
    assert np.mean([rates[doc_id] for doc_id, toxic in held_out if toxic == 0]) >= 0.98
    assert np.mean([rates[doc_id] for doc_id, toxic in held_out if toxic == 1]) <= 0.5
