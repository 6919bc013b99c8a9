"""Small synthetic test corpora and naive reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql.functions import lit

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
SPACES = " \t\n\v\f\r"

# Names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMNS = "key Found row hash words start hit place copy copies guess shard n_lines score a.b _salt".split()


def make_random_text(seed, n_words=60, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
        )
        + "."
    )


# Covers null, empty, blank, non-ASCII and very long texts; null and 64-bit IDs; a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "Ünï ÇODE 😀 İx y"),
    (5, make_random_text("long", 60_000)),
    (6, "x" * 100_000),
    (None, make_random_text("unnamed")),
    (2**40, make_random_text("twice")),
    (2**40, make_random_text("twice")),
    (-9, make_random_text("first")),
    (-9, make_random_text("second")),
]


def frame(spark, rows, **dtypes):
    schema = pa.schema(dtypes)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(dtypes, row, strict=True)) for row in rows], schema
        )
    )


def make_documents_frame(spark, rows, add_colliding_columns=True):
    df = frame(spark, rows, doc_id="int64", text="string").coalesce(2)
    return (
        df.withColumns({name: lit(f"my {name}") for name in COLLIDING_COLUMNS})
        if add_colliding_columns
        else df
    )


def assert_columns_preserved(df, *overwritten_columns):
    preserved_columns = [
        name for name in COLLIDING_COLUMNS if name not in overwritten_columns
    ]
    assert df.columns[: len(COLLIDING_COLUMNS) + 2] == [
        "doc_id",
        "text",
        *COLLIDING_COLUMNS,
    ]
    assert all(dict(df.dtypes)[name] == "string" for name in preserved_columns)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if line.strip(SPACES)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text):
    words = split_words((text or "").translate(LOWER))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(1, len(words) - 3))
        if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, radius):
    """Return connected components of unsigned fingerprints, linking pairs at Hamming distance <= `radius`."""
    groups = []
    for fp in set(fingerprints):
        matches = [
            group
            for group in groups
            if any((fp ^ other).bit_count() <= radius for other in group)
        ]
        groups = [group for group in groups if group not in matches] + [
            frozenset({fp}).union(*matches)
        ]
    return set(groups)


def near_duplicate_rows(rows):
    """Return a multiset of (doc_id, unsigned fingerprint, minimum doc_id in the group), one per input row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    ids_by_group = defaultdict(list)
    group_by_fp = {
        fp: group
        for group in hamming_groups([fp for _, fp in fingerprints], 4)
        for fp in group
    }
    for doc_id, fp in fingerprints:
        ids_by_group[group_by_fp[fp]] += [] if doc_id is None else [doc_id]
    return Counter(
        (doc_id, fp, min(ids_by_group[group_by_fp[fp]], default=None))
        for doc_id, fp in fingerprints
    )
