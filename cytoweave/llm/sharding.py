"""Balanced sharding that co-locates linked documents.

Documents are shuffled by a seeded hash and assigned round-robin. Balanced label propagation then moves linked
documents towards their neighbours, and unlinked documents fill the remaining capacity, so shard row counts
differ by at most one. A group that is larger than a shard overflows into other shards.

Only built-in functions and joins are used. Every row gets its own slot, including duplicate rows and rows
with a null id, since an upsampled corpus contains intentional duplicates. A null text is treated as an
empty string. The result depends on the rows and the seed, not on row order or partitioning.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    crc32,
    explode,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from cytoweave.arguments import require_integer
from cytoweave.functions.arrays import count_at_most, literal_array
from cytoweave.llm.documents import (
    SPACES,
    content_hash,
    document_key,
    or_blank,
    unique_column_name,
)
from cytoweave.llm.label_propagation import propagate_shards, compute_shard_loads
from cytoweave.operators.joins import salted_join
from cytoweave.operators.ordering import add_row_index
from cytoweave.sources.scratch import materialize, materialize_with_count

# Framing bytes per document in a shard, in addition to its text.
RECORD_OVERHEAD = 16

# Minimum paragraph length (about forty words), long enough that two documents do not match by chance.
PARAGRAPH_BYTES = 250


def plan_shards(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Build the manifest: each row's key, doc_id, size in bytes, text_crc32, shard, and contiguous per-shard `slot`.

    `links` holds (src, dst) pairs of document ids, such as hyperlinks. Duplicate links add weight, and links with
    an unknown or null endpoint are ignored. If `links` is omitted, documents with identical texts are linked.
    """
    require_integer("n_shards", n_shards, 1)
    text = or_blank("text")
    rows, n_rows = materialize_with_count(
        docs.select(
            _row_key().alias("key"),
            (octet_length(text).cast("bigint") + RECORD_OVERHEAD).alias("size"),
            crc32(text).alias("text_crc32"),
            content_hash(text).alias("content"),
            monotonically_increasing_id().alias("arrival"),
        )
    )
    # `arrival` is only a tiebreaker for rows that are equal in every column.
    nodes = add_row_index(rows, [xxhash64(lit(seed), "key"), "key", "arrival"], "node")
    capacity = n_rows // n_shards + (np.arange(n_shards) < n_rows % n_shards)
    assignments = propagate_shards(
        (
            _build_duplicate_links(nodes)
            if links is None
            else _map_links_to_nodes(links, nodes)
        ),
        capacity,
    )
    manifest = _assign_shard_slots(
        nodes.drop("content", "arrival"), assignments, capacity
    )
    return manifest.select("key", "key.doc_id", "size", "text_crc32", "shard", "slot")


def shard_documents(
    docs: DataFrame, n_shards: int, links: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Return all rows of `docs` with the `shard` and `slot` assigned by `plan_shards`."""
    key_col = unique_column_name(docs, "key")
    assignment_col = unique_column_name(docs, "place")
    manifest = (
        plan_shards(docs, n_shards, links, seed)
        .select("key", struct("shard", "slot"))
        .toDF(key_col, assignment_col)
    )
    # Cast to the stored key's exact type so that the join reuses the deduplication shuffle.
    join_key = _row_key().cast(manifest.schema[key_col].dataType)
    distinct_docs = docs.select(
        join_key.alias(key_col), struct("*").alias("row")
    ).dropDuplicates([key_col])
    joined = salted_join(manifest, distinct_docs, key_col, assignment_col).select(
        "row.*", assignment_col
    )
    return joined.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(assignment_col)


def build_paragraph_links(
    docs: DataFrame, min_bytes: int = PARAGRAPH_BYTES
) -> DataFrame:
    """Build (src, dst) links between documents that share a paragraph, for a corpus without hyperlinks or duplicates.

    Co-locating these documents reduces text leakage between a held-out shard and the other shards.
    A paragraph is a line of at least `min_bytes` after trimming whitespace. Each forms a star graph: every other
    document containing it links once to the minimum id, regardless of how often it occurs. Null ids and null or
    empty texts produce no links.
    """
    require_integer("min_bytes", min_bytes, 1)
    lines = transform(
        split(or_blank("text"), "\n"), lambda line: btrim(line, lit(SPACES))
    )
    paragraphs = F.filter(lines, lambda line: octet_length(line) >= min_bytes)
    occurrences = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").alias("src"), explode(paragraphs).alias("line")
    )
    occurrences = materialize(
        occurrences.select("src", xxhash64("line").alias("paragraph")).distinct()
    )
    hubs = (
        occurrences.groupBy("paragraph")
        .agg(F.min("src").alias("dst"), count("*").alias("n_docs"))
        .where("n_docs > 1")
    )
    return (
        salted_join(occurrences, hubs, "paragraph", "src")
        .where("src != dst")
        .select("src", "dst")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one Parquet partition `shard=N` per shard. Reading its files in name order yields rows sorted by slot."""
    partitioned = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(path)


def _row_key() -> Column:
    """Build a key over all columns, so that rows with the same key are interchangeable."""
    return document_key().withField(
        "rest_hash", xxhash64(to_json(struct("*").dropFields("text")))
    )


def _build_duplicate_links(nodes: DataFrame) -> DataFrame:
    """Build a star graph per group of identical texts. Small groups get higher weights, as they can fit in one shard."""
    groups = nodes.groupBy("content").agg(
        F.min("node").alias("dst"), count("*").alias("n_copies")
    )
    weight = greatest(16 - floor(log2("n_copies")), lit(1))
    hubs = groups.where("n_copies > 1").select("content", "dst", weight.alias("weight"))
    return salted_join(
        nodes.selectExpr("content", "node AS src"), hubs, "content", "src"
    )


def _map_links_to_nodes(links: DataFrame, nodes: DataFrame) -> DataFrame:
    node_lookup = materialize(nodes.groupBy("key.doc_id").agg(F.min("node")))
    links = links.groupBy(col("src").alias("src_id"), col("dst").alias("dst_id")).agg(
        count("*").alias("weight")
    )
    links = salted_join(
        materialize(links.dropna()),
        node_lookup.toDF("src_id", "src"),
        "src_id",
        "dst_id",
    )
    return salted_join(
        materialize(links), node_lookup.toDF("dst_id", "dst"), "dst_id", "src_id"
    )


def _assign_shard_slots(
    nodes: DataFrame, assignments: DataFrame, capacity: np.ndarray
) -> DataFrame:
    """Add `shard` and `slot`. Assigned nodes are numbered by shard, then unassigned nodes fill the free slots in order."""
    loads = compute_shard_loads(assignments, len(capacity))
    free_slot_bounds = loads.sum() + np.cumsum(capacity - loads)
    ordered = nodes.join(assignments.hint("merge"), "node", "left")
    ordered = add_row_index(ordered, [col("shard").asc_nulls_last(), "node"], "place")
    ordered = ordered.withColumn(
        "shard", coalesce("shard", count_at_most(free_slot_bounds, col("place")))
    )
    slot_offsets = when(
        col("place") < int(loads.sum()),
        literal_array(np.cumsum(loads) - loads, "bigint"),
    )
    slot_offsets = slot_offsets.otherwise(
        literal_array(free_slot_bounds - capacity, "bigint")
    )
    return ordered.withColumn("slot", col("place") - slot_offsets[col("shard")])
