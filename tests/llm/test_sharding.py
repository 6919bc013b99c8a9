import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from cytoweave.llm import queries
from cytoweave.llm.sharding import (
    build_paragraph_links,
    plan_shards,
    shard_documents,
    write_shards,
)
from cytoweave.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_frame,
    frame,
    make_random_text,
)
from tests.support import collect_sorted_tuples


def assert_shards_balanced_and_contiguous(assignments, n_shards):
    sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1


def test_small_groups_are_colocated_and_oversized_group_fills_a_shard(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SALTED_ROWS", 20)
    texts = (
        ["giant"] * 100
        + [f"group {i // 3}" for i in range(60)]
        + [f"{i}" for i in range(141)]
    )
    rows = collect_sorted_tuples(
        plan_shards(make_documents_frame(spark, list(enumerate(texts))), 6),
        "doc_id",
        "shard",
        "slot",
    )
    assert_shards_balanced_and_contiguous([row[1:] for row in rows], 6)
    assert all(
        len({shard for _, shard, _ in rows[start : start + 3]}) == 1
        for start in range(100, 160, 3)
    )
    assert max(Counter(shard for _, shard, _ in rows[:100]).values()) >= 30


def test_swaps_reduce_edge_cut_of_explicit_links_when_shards_are_full(spark):
    rng = random.Random(0)
    sites = [range(start, start + 20) for start in range(0, 80, 20)]
    links = [
        pair for site in sites for pair in combinations(site, 2) if rng.random() < 0.5
    ]
    docs_df = make_documents_frame(spark, [(doc_id, "page") for doc_id in range(80)])
    raw_links_df = frame(
        spark, [*links, (0, 0), (0, None), (0, 999)], src="int64", dst="int64"
    )
    rows = collect_sorted_tuples(
        plan_shards(docs_df, 4, raw_links_df), "doc_id", "shard", "slot"
    )
    assert_shards_balanced_and_contiguous([row[1:] for row in rows], 4)
    assert sum(rows[src][1] != rows[dst][1] for src, dst in links) <= 0.45 * len(
        links
    ), "at random, 3 in 4 are cut"


def test_shared_paragraph_yields_one_star_graph_despite_duplicates(spark, monkeypatch):
    monkeypatch.setattr(joins, "SALTED_ROWS", 20)
    notice = make_random_text("notice")
    quote = make_random_text("quote")
    rows = [
        (doc_id, f"menu\n{make_random_text(doc_id)}\n{notice}")
        for doc_id in range(100, 160)
    ]
    rows += [
        (200, f"{quote}\n{quote}"),
        (201, f"menu\n \t{quote}\r\n"),
        (201, quote),
        (None, quote),
        (202, "menu"),
    ]
    links = collect_sorted_tuples(
        build_paragraph_links(make_documents_frame(spark, EDGE_CASE_ROWS + rows))
    )
    assert links == [(doc_id, 100) for doc_id in range(101, 160)] + [(201, 200)]


def test_edge_case_rows_get_unique_slots_independent_of_partitioning(spark, tmp_path):
    docs_df = make_documents_frame(spark, EDGE_CASE_ROWS)
    sharded_df = shard_documents(docs_df, 3)
    rows = collect_sorted_tuples(sharded_df, "shard", "slot", "doc_id", "text")
    assert Counter(row[2:] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert_shards_balanced_and_contiguous([row[:2] for row in rows], 3)
    assert_columns_preserved(sharded_df, "shard")
    reordered_df = plan_shards(make_documents_frame(spark, EDGE_CASE_ROWS[::-1]), 3)
    assert collect_sorted_tuples(reordered_df, "shard", "slot", "doc_id") == [
        row[:3] for row in rows
    ]

    write_shards(sharded_df.select("shard", "slot"), str(tmp_path / "shards"))
    part_files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == [0, 1, 2, 3]


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(shard_documents(make_documents_frame(spark, []), 40))
        == []
    )


def test_manifest_colocates_duplicates_on_sample_data(spark, tables, corpus):
    texts = dict(
        corpus.sql(
            "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
        ).fetchall()
    )
    rows = collect_sorted_tuples(queries.shard_manifest(spark, tables.folder))
    shards_by_text = defaultdict(set)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in sorted(texts.items())
    ]
    assert [row[:4] for row in rows] == expected
    assert_shards_balanced_and_contiguous([row[4:6] for row in rows], 40)
    for row in rows:
        shards_by_text[texts[row[0]]].add(row[4])
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
