"""Helpers for tokenizing documents and joining per-document results back to the input rows."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    xxhash64,
)

# ASCII whitespace characters. A word is a run of any other characters.
SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def or_blank(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD) -> Column:
    """Return all matches of `pattern`.

    The result is non-nullable, so the optimizer adds no null check that would evaluate the regex again.
    """
    return coalesce(regexp_extract_all(text, lit(pattern), 0), array())


def content_hash(text: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible across trillions of texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Return the non-null composite key (doc_id, text_hash), which distinguishes texts that share an id."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(or_blank("text")).alias("text_hash")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join `results` (one row per document `key`) to `docs` and set the columns from `build_columns(result)`."""
    result_col = unique_column_name(docs, "found")
    joined = docs.join(
        results.select(struct("*").alias(result_col)),
        document_key() == col(result_col)["key"],
        how,
    )
    return joined.withColumns(build_columns(col(result_col))).drop(result_col)
