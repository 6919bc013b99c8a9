"""Near-duplicate document detection with SimHash.

Each text is hashed to a 64-bit fingerprint such that similar texts have a small Hamming distance. Fingerprints
are deduplicated before any comparison, nearby ones are linked by an exact search (see `hamming`), and the groups
are the connected components of those links.

Null, empty and blank texts have fingerprint zero and are grouped like any others. Texts are never
truncated. Null ids sort last, so a group's id is null only if all of its members have null ids.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, row_number, struct

from cytoweave.arguments import require_integer, require_number
from cytoweave.llm.documents import document_key, or_blank, unique_column_name
from cytoweave.llm.hamming import link_fingerprints
from cytoweave.operators.components import connected_components
from cytoweave.operators.joins import salted_join
from cytoweave.sources.scratch import materialize

SHINGLE_WORDS = 4
RADIUS = 4

# Above this Hamming distance, unrelated texts in a large corpus would all be linked.
MAX_RADIUS = 12

_HASH_SEED = 42

# Shingles processed per chunk; the per-bit counts must fit in 16-bit counters.
_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed bigint.

    Words are split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words` words (or the
    whole text, if shorter) is hashed with XXH64. An output bit is set if it is set in a majority of the hashes.
    """
    require_integer("shingle_words", shingle_words, 1)

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(
                (_simhash(text.as_py(), shingle_words) for text in texts),
                np.int64,
                len(texts),
            )
        )

    return simhash(or_blank(text).cast("binary"))


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return each row's key, doc_id, fingerprint, `component_id` (the minimum id in its group) and `is_first`.

    `is_first` marks each group's single canonical document: the one with the minimum id, with ties broken by key.
    """
    require_integer("radius", radius, 0)
    require_number("radius", radius, 0, MAX_RADIUS)
    fingerprints = docs.select(document_key(), fingerprint("text", shingle_words))
    fingerprints = materialize(fingerprints.toDF("key", "fingerprint"))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        link_fingerprints(distinct_fingerprints, radius)
    ).selectExpr("node AS fingerprint", "component")
    linked = materialize(
        components.join(distinct_fingerprints.hint("merge"), "fingerprint")
    )
    canonical_by_component = linked.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    canonical_by_fingerprint = salted_join(
        linked, canonical_by_component, "component", "fingerprint"
    ).select("fingerprint", "leader")
    canonical_keys = distinct_fingerprints.join(
        canonical_by_fingerprint.hint("merge"), "fingerprint", "left"
    )
    canonical_keys = canonical_keys.select(
        "fingerprint", coalesce("leader", "first")["key"].alias("first")
    )
    return salted_join(fingerprints, canonical_keys, "fingerprint", "key").select(
        "key",
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("key") == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep only the canonical document of each group. If several rows share its key, keep the one that sorts first."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    canonical_keys = (
        group_near_duplicates(docs, shingle_words, radius)
        .where("is_first")
        .select(col("key").alias(key_col))
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    # Cast to the stored key's exact type so that the join reuses the window's shuffle of the texts.
    join_key = document_key().cast(canonical_keys.schema[key_col].dataType)
    keyed_docs = docs.withColumns(
        {key_col: join_key, rank_col: struct("*").dropFields("text").cast("string")}
    )
    deduplicated = keyed_docs.withColumn(
        rank_col, row_number().over(dedup_window)
    ).where(col(rank_col) == 1)
    return deduplicated.join(canonical_keys.hint("merge"), key_col, "left_semi").drop(
        key_col, rank_col
    )


def _simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]
