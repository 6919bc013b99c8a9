"""Chunked edge storage for operators that repeatedly join a large graph's edges with its nodes.

A directed edge (link) takes only a few bytes, so as its own row it costs far more to shuffle, sort and store
than to process. Here each row is a chunk (run) of edges assigned to the same `block` of a `graph`, with one
binary value per column. To join on an endpoint, the chunks are cogrouped with the nodes by shard, which is a
hash of that endpoint.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, sequence, when

from cytoweave.functions.segments import expand_ranges, run_starts, stable_argsort
from cytoweave.operators.edges import by_block
from cytoweave.sources.scratch import materialize

# Average number of directed edges per shard, and the maximum per chunk.
SHARD_LINKS = 2**19
EDGES_PER_CHUNK = 2**10

EDGE_COLUMN_TYPES = {"src": "bigint", "dst": "bigint", "weight": "double"}

_NUMPY_DTYPES = {"int": "<i4", "bigint": "<i8", "double": "<f8"}

# Constants for a multiplicative hash that both Spark and NumPy can compute without overflow.
_PRIME, _FACTOR = 2**31 - 1, 950_706_376

# Equal-length arrays keyed by column name.
EdgeArrays = dict[str, np.ndarray]


@dataclass(frozen=True, eq=False)
class Shards:
    """Hash partitioner for nodes, and for edges by one endpoint.

    Skewed (`crowded`) nodes are replicated to every shard, and their edges are salted with the other endpoint.
    """

    count: int
    crowded: Sequence[int]

    @classmethod
    def holding(cls, n_links: int, crowded: Sequence[int] = ()) -> "Shards":
        return cls(max(1, math.ceil(n_links / SHARD_LINKS)), crowded)

    def of_links(
        self, endpoints: np.ndarray, other_endpoints: np.ndarray
    ) -> np.ndarray:
        keys = endpoints % _PRIME
        is_skewed = np.isin(endpoints, np.array(self.crowded, np.int64))
        keys[is_skewed] += other_endpoints[is_skewed] % _PRIME
        return keys * _FACTOR % _PRIME % self.count

    def of_nodes(self) -> Column:
        shard_id = (pmod("node", lit(_PRIME)) * _FACTOR % _PRIME % self.count).cast(
            "int"
        )
        if not self.crowded:
            return shard_id
        is_skewed = expr(f"node IN ({', '.join(map(str, self.crowded))})")
        return explode(
            when(is_skewed, sequence(lit(0), lit(self.count - 1))).otherwise(
                array(shard_id)
            )
        )


@dataclass(frozen=True, eq=False)
class LinkRuns:
    """Edge chunks (graph, block, *types), where `block` is the shard of the endpoint `end` ('src' or 'dst')."""

    rows: DataFrame
    types: dict[str, str]
    shards: Shards
    end: str
    n_graphs: int

    @classmethod
    def pack(cls, edges: DataFrame, shards: Shards, n_graphs: int) -> "LinkRuns":
        """Materialize both directions of the edges (graph, src, dst, weight) as chunks sharded by `src`."""

        def encode_batches(buffered: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            forward = pa.Table.from_batches(buffered)
            backward = [forward[name] for name in ("graph", "dst", "src", "weight")]
            table = pa.concat_tables(
                [forward, pa.table(backward, schema=forward.schema)]
            )
            edge_arrays = {name: np.asarray(table[name]) for name in EDGE_COLUMN_TYPES}
            graphs = table["graph"].combine_chunks().dictionary_encode()
            group_ids = np.asarray(
                graphs.indices, np.int64
            ) * shards.count + shards.of_links(edge_arrays["src"], edge_arrays["dst"])
            runs = encode_edge_chunks(edge_arrays, group_ids)
            graph_indices, block_ids = np.divmod(
                np.asarray(runs["block"]), shards.count
            )
            runs = runs.set_column(0, "block", pa.array(block_ids))
            return runs.add_column(
                0, "graph", graphs.dictionary.take(graph_indices)
            ).to_batches()

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffered = []
            for batch in batches:
                buffered.append(batch)
                # Each input edge becomes two directed edges.
                if 2 * sum(map(len, buffered)) >= SHARD_LINKS:
                    yield from encode_batches(buffered)
                    buffered = []
            if buffered:
                yield from encode_batches(buffered)

        typed_edges = edges.select(
            "graph",
            *[col(name).cast(dtype) for name, dtype in EDGE_COLUMN_TYPES.items()],
        )
        rows = typed_edges.dropna(subset=["src", "dst"]).mapInArrow(
            encode_partition, f"graph bigint, {edge_chunk_schema(EDGE_COLUMN_TYPES)}"
        )
        return cls(materialize(rows), EDGE_COLUMN_TYPES, shards, "src", n_graphs)

    @classmethod
    def among(
        cls, rows: DataFrame, shards: Shards, endpoint: str, n_graphs: int
    ) -> "LinkRuns":
        """Extract the edge chunks from a table of mixed row types, where all other rows have a null `block`."""
        runs = rows.where("block IS NOT NULL").select(
            "graph", "block", *EDGE_COLUMN_TYPES
        )
        return cls(runs, EDGE_COLUMN_TYPES, shards, endpoint, n_graphs)

    def union(self, other: "LinkRuns") -> "LinkRuns":
        return replace(self, rows=self.rows.unionByName(other.rows))

    def types_with(self, nodes: DataFrame) -> dict[str, str]:
        """Return the edge column types after a join with `nodes`."""
        return self.types | {
            f"{self.end}_{name}": dtype
            for name, dtype in nodes.drop("graph", "node").dtypes
        }

    def join(
        self, nodes: DataFrame, transform: Callable[[EdgeArrays], pa.Table], schema: str
    ) -> DataFrame:
        """Inner join the edges on `end` with distinct `nodes` (graph, node, *attributes) and `transform` each shard.

        The joined edges carry each attribute as <end>_<attribute>. The result has `graph` and the columns of `schema`.
        """
        column_types = self.types
        endpoint = self.end
        attributes = nodes.drop("graph", "node").columns

        def join_shard(shard_nodes: pa.Table, runs: pa.Table) -> pa.Table:
            if not len(shard_nodes) or not len(runs):
                return pa.table({})
            links = decode_edge_chunks(runs, column_types)
            node_indices = pc.index_in(
                pa.array(links[endpoint]),
                value_set=shard_nodes["node"].combine_chunks(),
            )
            if node_indices.null_count:
                filter_edges_in_place(links, np.asarray(node_indices.is_valid()))
            node_indices = np.asarray(node_indices.drop_null())
            links |= {
                f"{endpoint}_{name}": np.asarray(shard_nodes[name])[node_indices]
                for name in attributes
            }
            return concat_group_results(runs, transform(links))

        sharded_nodes = nodes.withColumn("node", col("node").cast("bigint")).withColumn(
            "block", self.shards.of_nodes()
        )
        cogrouped = self._by_shard(sharded_nodes).cogroup(self._by_shard(self.rows))
        return cogrouped.applyInArrow(join_shard, f"graph bigint, {schema}")

    def leaving(self, nodes: DataFrame, shards: Shards) -> "LinkRuns":
        """Join with `nodes` and reassign the edges to `shards` by `dst`."""

        def reshard_by_dst(links: EdgeArrays) -> pa.Table:
            return encode_edge_chunks(
                links, shards.of_links(links["dst"], links["src"])
            )

        column_types = self.types_with(nodes)
        return LinkRuns(
            self.join(nodes, reshard_by_dst, edge_chunk_schema(column_types)),
            column_types,
            shards,
            "dst",
            self.n_graphs,
        )

    def unpacked(self, nodes: DataFrame) -> DataFrame:
        """Join with `nodes` and return one decoded row per edge."""
        return self.join(
            nodes,
            pa.table,
            ", ".join(
                f"{name} {dtype}" for name, dtype in self.types_with(nodes).items()
            ),
        )

    def map_shards(
        self, transform: Callable[[EdgeArrays], Sequence[pa.Table]], schema: str
    ) -> DataFrame:
        """Apply `transform` to each shard's edges. The combined result has `graph` and the columns of `schema`."""
        column_types = self.types

        def process_shard(runs: pa.Table) -> pa.Table:
            return concat_group_results(
                runs, *transform(decode_edge_chunks(runs, column_types))
            )

        return self._by_shard(self.rows).applyInArrow(
            process_shard, f"graph bigint, {schema}"
        )

    def _by_shard(self, rows: DataFrame) -> GroupedData:
        return by_block(rows, self.shards.count * self.n_graphs)


def edge_chunk_schema(column_types: dict[str, str]) -> str:
    return ", ".join(["block int", *[f"{name} binary" for name in column_types]])


def encode_edge_chunks(links: EdgeArrays, block_ids: np.ndarray) -> pa.Table:
    """Group edges by their target block and encode them as binary chunks (block, *links)."""
    order = stable_argsort(block_ids)
    block_starts = run_starts(block_ids[order])
    block_indices, chunk_indices = expand_ranges(
        np.zeros_like(block_starts),
        -(-np.diff(block_starts, append=len(order)) // EDGES_PER_CHUNK),
    )
    chunk_starts = block_starts[block_indices] + chunk_indices * EDGES_PER_CHUNK
    bounds = np.append(chunk_starts, len(order))

    def encode_column(values: np.ndarray) -> pa.Array:
        offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(chunk_starts), [None, offsets, pa.py_buffer(values[order])]
        )

    columns = {name: encode_column(values) for name, values in links.items()}
    return pa.table(
        {"block": pa.array(block_ids[order[chunk_starts]], pa.int32())} | columns
    )


def decode_edge_chunks(runs: pa.Table, column_types: dict[str, str]) -> EdgeArrays:
    """Decode chunks into edge arrays. A single batch is already contiguous, so it is decoded without copying."""

    def concat_buffers(column: pa.ChunkedArray) -> pa.Buffer | bytes:
        buffers = [
            _get_data_buffer(chunk.cast(pa.binary()))
            for chunk in column.chunks
            if len(chunk)
        ]
        return buffers[0] if len(buffers) == 1 else b"".join(buffers)

    return {
        name: np.frombuffer(concat_buffers(runs[name]), _NUMPY_DTYPES[dtype])
        for name, dtype in column_types.items()
    }


def _get_data_buffer(values: pa.BinaryArray) -> pa.Buffer:
    _, offsets, data = values.buffers()
    return data.slice(
        np.frombuffer(offsets, np.int32, values.offset + 1)[-1],
        values.total_values_length,
    )


def filter_edges_in_place(links: EdgeArrays, mask: np.ndarray) -> None:
    """Filter edges by `mask` one column at a time, so at most one column is duplicated in memory."""
    for name in links:
        links[name] = links[name][mask]


def concat_group_results(group: pa.Table, *results: pa.Table) -> pa.Table:
    """Concatenate one group's result tables, whose schemas may differ, and prepend the group's `graph` column."""
    rows = pa.concat_tables(results, promote_options="default")
    return rows.add_column(0, "graph", pa.repeat(group["graph"][0], len(rows)))
