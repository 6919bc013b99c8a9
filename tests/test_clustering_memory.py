"""Tests for the peak memory of clustering tasks on full-size edge shards and blocks."""

import numpy as np
import pyarrow as pa
import pytest

from cytoweave.functions.segments import factorize_keys
from cytoweave.operators.block_moves import optimize_block
from cytoweave.operators.leiden import (
    _INTER_PART_LINK_TYPES,
    _LABELLED_LINK_TYPES,
    _aggregate_edges,
)
from cytoweave.operators.link_runs import (
    EDGE_COLUMN_TYPES,
    SHARD_LINKS,
    Shards,
    decode_edge_chunks,
    encode_edge_chunks,
)
from tests.test_task_memory import measure_peak_memory


def to_single_block_runs(**edges):
    return encode_edge_chunks(edges, np.zeros(len(edges["src"]), int))


def test_shard_aggregation_has_bounded_peak_memory():
    src, dst = np.divmod(np.random.default_rng(0).permutation(SHARD_LINKS), 512)
    chunks = to_single_block_runs(
        src=src, dst=dst, weight=src + 1.0, dst_mass=np.full(SHARD_LINKS, 2.0)
    )
    (nodes, aggregated_chunks), peak = measure_peak_memory(
        lambda: _aggregate_edges(
            decode_edge_chunks(chunks, _INTER_PART_LINK_TYPES), Shards(1, ())
        )
    )
    src, dst = np.divmod(np.arange(SHARD_LINKS), 512)
    np.testing.assert_equal(
        decode_edge_chunks(aggregated_chunks, EDGE_COLUMN_TYPES),
        {"src": src, "dst": dst, "weight": src + 1.0},
    )
    assert nodes.to_pylist() == [
        {"node": node, "degree": 512, "density": (node + 1) / 2}
        for node in np.unique(src)
    ]
    assert peak < 40


def test_large_block_optimization_has_bounded_peak_memory():
    node_ids = np.arange(17 * 2000)
    src = node_ids.repeat(16)
    dst = src // 17 * 17 + (src + np.tile(np.arange(1, 17), len(node_ids))) % 17
    ones = np.ones(len(src))
    chunks = to_single_block_runs(
        src=src, dst=dst, weight=ones, dst_label=dst, dst_label_mass=16 * ones
    )
    constant_columns = {
        "mass": 16.0,
        "label_mass": 16.0,
        "volume": 16,
        "scale": 1 / len(src),
        "seed": 0,
        "has_moved": False,
    }
    nodes = pa.table(
        {"node": node_ids, "label": node_ids}
        | {
            name: np.full(len(node_ids), value)
            for name, value in constant_columns.items()
        }
    )
    (members, outgoing_edges), peak = measure_peak_memory(
        lambda: optimize_block(nodes, decode_edge_chunks(chunks, _LABELLED_LINK_TYPES))
    )
    np.testing.assert_array_equal(members["part"], node_ids // 17 * 17)
    assert not len(outgoing_edges["src"]) and peak < 60


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_edge_chunks_decode_from_sliced_batches(kind):
    edges = {"src": np.arange(10), "dst": -np.arange(10), "weight": np.arange(10) / 4}
    chunks = (
        encode_edge_chunks(edges, np.arange(10) // 2)
        .select(list(edges))
        .cast(pa.schema(dict.fromkeys(edges, kind)))
    )
    for slices, row_indices in [
        ([chunks[:0]], []),
        ([chunks[1:2]], [2, 3]),
        ([chunks[4:], chunks[:0], chunks[:1]], [8, 9, 0, 1]),
    ]:
        expected = {name: values[row_indices] for name, values in edges.items()}
        np.testing.assert_equal(
            decode_edge_chunks(pa.concat_tables(slices), EDGE_COLUMN_TYPES), expected
        )


@pytest.mark.parametrize(
    "keys", [[], [7], [5, -3, 5, 0, -3], [2**63 - 1, -(2**63), 0, 2**63 - 1]]
)
def test_keys_are_factorized_in_ascending_order(keys):
    keys = np.array(keys, np.int64)
    np.testing.assert_equal(factorize_keys(keys), np.unique(keys, return_inverse=True))
