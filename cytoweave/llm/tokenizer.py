"""Token counting with a public tokenizer's vocabulary file.

The file is read once and broadcast, so executors need the tokenizer's library but not the file.
"""

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cytoweave.arguments import require_choice, require_number
from cytoweave.llm.documents import or_blank

MAX_VOCABULARY_BYTES = 64 * 2**20

# Pre-tokenization pattern for byte-level BPE; merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum characters passed to tiktoken per call; its regex engine fails on very long unbroken runs.
_CHUNK_CHARS = 2**15
_UP_TO_LAST_WORD = re.compile(r".*\S(?=[ \t\r\n])", re.DOTALL)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer backed by a `.tiktoken` rank file, a Hugging Face tokenizers `.json` file, or a SentencePiece `.model`."""

    file_name: str
    vocabulary: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, directory: str | None = None) -> "Tokenizer":
        """Load a vocabulary from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        require_choice("the vocabulary's file type", path.suffix, _COUNTER_FACTORIES)
        require_number(
            "the vocabulary's size", path.stat().st_size, 1, MAX_VOCABULARY_BYTES
        )
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file stem plus a vocabulary digest, which keeps counts from different vocabularies separate."""
        return f"{Path(self.file_name).stem}@{hashlib.sha256(self.vocabulary).hexdigest()[:12]}"

    def count(self, spark: SparkSession, text: Column | str) -> Column:
        """Count tokens in the full text (0 for null). Special tokens are not added; any in the input are encoded as plain text."""
        vocabulary = spark.sparkContext.broadcast(self.vocabulary)
        make_counter = _COUNTER_FACTORIES[Path(self.file_name).suffix]

        @arrow_udf("bigint")
        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            counter = make_counter(vocabulary.value)
            for texts in batches:
                yield pa.array(
                    [counter(text.as_py().decode(errors="replace")) for text in texts],
                    pa.int64(),
                )

        return count_tokens(or_blank(text).cast("binary"))


def _make_tiktoken_counter(vocabulary: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: sum(
        len(encoding.encode_ordinary(chunk)) for chunk in _iter_text_chunks(text)
    )


def _make_json_counter(vocabulary: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(vocabulary: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks split at word ends, which no token can span. Fall back to the size limit if a chunk has no word end."""
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        match = _UP_TO_LAST_WORD.match(text, start, start + _CHUNK_CHARS)
        end = match.end() if match else start + _CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


_COUNTER_FACTORIES = {
    ".tiktoken": _make_tiktoken_counter,
    ".json": _make_json_counter,
    ".model": _make_sentencepiece_counter,
}
