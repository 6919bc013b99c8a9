"""Tests for the peak memory usage of functions that run inside Spark tasks."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cytoweave.functions.arrow import list_values, to_lists, to_vectors
from cytoweave.functions.sparse import SparseRows, add_cross_products
from cytoweave.operators import components, neighbors
from cytoweave.operators.link_runs import (
    EDGE_COLUMN_TYPES,
    LinkRuns,
    Shards,
    decode_edge_chunks,
)
from cytoweave.operators.neighbor_geometry import Buckets
from cytoweave.operators.neighbor_recall import EXHAUSTIVE_EFFORT
from cytoweave.operators.packing import pack_entries
from tests.support import make_gene_axis

N_GENES = 1000


@pytest.fixture
def tasks(spark, monkeypatch):
    """Capture the functions passed to mapInArrow, in call order."""
    captured_funcs = []
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, function, schema):
        captured_funcs.append(function)
        return original_map_in_arrow(df, function, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    return captured_funcs


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def total(batches, column):
    return sum(list_values(batch[column]).sum() for batch in batches)


def make_fully_populated_rows(n_cells):
    lengths = np.full(n_cells, N_GENES)
    gene_indices = np.tile(np.arange(N_GENES, dtype=np.int32), n_cells)
    return {
        "indices": to_lists(lengths, gene_indices),
        "data": to_lists(lengths, np.ones(len(gene_indices))),
    }


def test_entry_packing_uses_bounded_memory(spark, tasks):
    entries_df = spark.createDataFrame(
        [], "cell_idx bigint, gene_idx bigint, data double"
    )
    pack_entries(
        entries_df, spark.range(1).toDF("cell_idx"), make_gene_axis(N_GENES), ["data"]
    )
    pack, merge = tasks

    cells, genes = np.divmod(np.arange(3_000_000), N_GENES)
    entry_batches = pa.table(
        {"cell_idx": cells, "gene_idx": genes, "data": np.ones(len(cells))}
    ).to_batches(10_000)
    packed_sum, peak_mb = measure_peak_memory(
        lambda: total(pack(iter(entry_batches)), "data")
    )
    assert packed_sum == len(cells) and peak_mb < 40

    run_indices = np.arange(3000)
    runs_batch = pa.record_batch(
        {
            "cell_idx": run_indices // 3,
            **make_fully_populated_rows(3000),
            "opens_cell": run_indices % 3 == 0,
        }
    )
    merged, peak_mb = measure_peak_memory(
        lambda: pa.Table.from_batches(merge(iter([runs_batch])))
    )
    assert merged["cell_idx"].to_pylist() == list(range(1000)) and peak_mb < 40
    np.testing.assert_array_equal(
        list_values(merged["data"]), np.full(1000 * N_GENES, 3.0)
    )


def test_edge_block_contraction_uses_bounded_memory():
    src = np.arange(1_000_000)
    endpoints = {"src": src, "dst": src // 10 * 10}
    block = pa.table(
        {
            "graph": np.zeros(len(src), int),
            **endpoints,
            **{f"{endpoint}_rank": -ids for endpoint, ids in endpoints.items()},
        }
    )

    def count_correct_edges():
        contracted_batches = components._contract_block(iter(block.to_batches(10_000)))
        return sum(
            (np.asarray(batch["src"]) // 10 * 10 + 9 == np.asarray(batch["dst"])).sum()
            for batch in contracted_batches
        )

    n_correct, peak_mb = measure_peak_memory(count_correct_edges)
    assert n_correct == len(src) and peak_mb < 80


def test_sparse_cross_products_use_bounded_memory():
    dense = (np.random.default_rng(0).random((10_000, 500)) < 0.035).astype(float)
    rows, columns = np.nonzero(dense)
    matrix = SparseRows(rows, columns, np.ones(len(rows)), dense.shape)
    products = np.zeros((500, 500))
    _, peak_mb = measure_peak_memory(
        lambda: add_cross_products(products, matrix, np.zeros(500), 0)
    )
    np.testing.assert_array_equal(products, dense.T @ dense)
    assert peak_mb < 30


def test_routing_queries_to_many_buckets_uses_bounded_memory(spark, tasks):
    n_queries, n_buckets = 10_000, 600
    vectors = np.random.default_rng(0).normal(size=(n_queries, 20))
    buckets = Buckets(
        vectors[:n_buckets],
        np.full(n_buckets, 9.0),
        np.ones(n_buckets, int),
        np.zeros(n_buckets),
    )
    schema = "cell_pos bigint, vec array<double>, bucket int, slice int, is_member boolean, radius double, patch bigint"
    neighbors._probe_candidate_buckets(
        spark.createDataFrame([], schema),
        buckets,
        np.arange(n_buckets) // 15,
        14,
        0,
        EXHAUSTIVE_EFFORT,
        1,
        None,
    )
    route, _ = tasks

    def count_probes():
        return sum(
            len(batch["trips"].flatten().flatten())
            for batch in route([pa.record_batch(queries)])
        )

    queries = {
        "vec": to_vectors(vectors),
        "radius": np.full(n_queries, 20.0),
        "bucket": np.zeros(n_queries, int),
    }
    n_probes, peak_mb = measure_peak_memory(count_probes)
    assert n_probes == n_queries * n_buckets and peak_mb < 30


def test_edge_packing_uses_bounded_memory(spark, tasks):
    LinkRuns.pack(
        spark.createDataFrame(
            [], "graph bigint, src bigint, dst bigint, weight double"
        ),
        Shards(200, ()),
        1,
    )
    (pack,) = tasks

    def sum_source_ids():
        return sum(
            decode_edge_chunks(pa.table(batch), EDGE_COLUMN_TYPES)["src"].sum()
            for batch in pack(iter(edges.to_batches(10_000)))
        )

    src = np.arange(2_000_000)
    edges = pa.table(
        {
            "graph": np.zeros(len(src), int),
            "src": src,
            "dst": 2 * src,
            "weight": np.ones(len(src)),
        }
    )
    source_id_sum, peak_mb = measure_peak_memory(sum_source_ids)
    assert source_id_sum == 3 * src.sum() and peak_mb < 45
