import random
from collections import Counter, defaultdict

import pytest

from cytoweave.llm import hamming, queries
from cytoweave.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_frame,
    frame,
    hamming_groups,
    near_duplicate_rows,
    make_random_text,
)
from tests.support import collect_sorted_tuples


def make_fingerprints():
    """Generate random chains with steps within and beyond the Hamming radius, a dense cluster, and boundary values."""
    rng = random.Random(0)
    fingerprints = {0, 0b1111, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for n_flips in rng.choices(range(3, 7), k=5):
            fingerprints.add(
                value := value ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
            )
    return fingerprints | {0xF0F0F0F0F0F0F000 | low_bits for low_bits in range(200)}


def make_fingerprints_frame(spark, fingerprints):
    return frame(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        fingerprint="int64",
    )


@pytest.mark.parametrize(
    "max_partners", [10**6, 1, 0.01], ids=["one group", "five masks", "fifteen masks"]
)
def test_tiled_linking_matches_all_pairs_components(spark, max_partners):
    fingerprints = make_fingerprints()
    edges = collect_sorted_tuples(
        hamming.link_fingerprints(
            make_fingerprints_frame(spark, fingerprints),
            4,
            tile_size=32,
            max_partners=max_partners,
        )
    )
    roots = brute_force.components(
        [(src % 2**64, dst % 2**64, 1) for src, dst in edges]
    )
    groups = defaultdict(set)
    for value in fingerprints:
        groups[roots.get(value, value)].add(value)
    assert set(map(frozenset, groups.values())) == hamming_groups(fingerprints, 4)


def test_only_tiles_with_close_bit_counts_are_paired(spark):
    tiles_df = hamming.build_tiles(
        make_fingerprints_frame(spark, make_fingerprints()), [0], tile_size=32
    )
    ranges = collect_sorted_tuples(tiles_df, "tile", "least", "most")
    expected = [
        (a, b)
        for a, _, max_bits in ranges
        for b, min_bits, _ in ranges
        if a <= b and min_bits - max_bits <= 4
    ]
    assert (
        collect_sorted_tuples(hamming.pair_tiles(tiles_df, 4), "tile", "partner")
        == expected
    )
    assert len(expected) < len(ranges) * (len(ranges) + 1) / 2


def test_candidates_per_fingerprint_stay_bounded_as_corpus_grows():
    for n_fingerprints in (10**3, 10**7, 10**9, 10**11):
        masks = hamming.build_group_masks(n_fingerprints, 4, hamming.MAX_CANDIDATES)
        assert (
            sum(n_fingerprints / 2 ** (mask % 2**64).bit_count() for mask in masks)
            <= 1.5 * hamming.MAX_CANDIDATES
        )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, make_random_text("unnamed").upper()),
        (31, make_random_text("long", 60_000) + " more"),
        (None, "by itself"),
    ]
    docs_df = make_documents_frame(spark, rows)
    actual = collect_sorted_tuples(
        group_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert Counter(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == near_duplicate_rows(rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == [None, -9, -9, 1, 4, 5, 6, 30, 2**40]
    assert_columns_preserved(deduplicated_df)


def test_drop_near_duplicates_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(drop_near_duplicates(make_documents_frame(spark, [])))
        == []
    )


def test_sample_corpus_groups_match_brute_force(spark, tables, corpus):
    actual = collect_sorted_tuples(queries.near_duplicate_groups(spark, tables.folder))
    expected = near_duplicate_rows(
        corpus.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    )
