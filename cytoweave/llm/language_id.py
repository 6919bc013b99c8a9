"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language and Spark aggregates the counts, so training uses all labeled text.
The model is a single matrix of languages by hash buckets, independent of corpus size. It is broadcast,
and each batch of texts is scored by multiplying its sparse n-gram matrix by the model matrix.

Texts are lowercased and split into words on non-letter ASCII characters. Long texts are processed in full,
in overlapping chunks. Texts that are null or contain no letters are excluded from training and labeled `und`.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from cytoweave.arguments import require_integer, require_number
from cytoweave.llm.documents import or_blank, unique_column_name

UNDETERMINED = "und"

# Maximum size of the log probability matrix to collect and broadcast: 256 languages at 17 hash bits.
MAX_MODEL_BYTES = 128 * 2**20

# N-grams overlap and repeat, so the raw posterior saturates at 1 even for junk text. All n-grams contribute
# to the score, but their total weight is capped at that of this many independent n-grams.
INDEPENDENT_NGRAMS = 2

# Characters hashed per NumPy call.
_BLOCK_CHARS = 2**16

# Odd hash multiplier that mixes the high bits well: 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(0x9E3779B1)

_BLANK_NON_LETTERS = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Sentinel bucket in which tasks report their document counts.
_DOC_COUNT_BUCKET = -1


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to `order`, hashed into 2 ** `hash_bits` buckets."""

    order: int = 4
    hash_bits: int = 17

    def __post_init__(self):
        require_integer("order", self.order, 1)
        require_number("hash_bits", self.hash_bits, 1, 24)

    def sparse_blocks(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield n-gram features as compressed sparse rows (text_indices, sizes, buckets), in blocks of bounded size.

        Chunk i belongs to text text_indices[i] and spans the next sizes[i] columns of `buckets`, which has one
        row per n-gram order.
        """
        text_indices, chunks, n_chars = [], [], 0
        for text_index, chunk in self._pieces(texts):
            text_indices.append(text_index)
            chunks.append(chunk)
            n_chars += len(chunk)
            if n_chars >= _BLOCK_CHARS:
                yield np.array(text_indices), *self._hashed(chunks)
                text_indices, chunks, n_chars = [], [], 0
        if chunks:
            yield np.array(text_indices), *self._hashed(chunks)

    def _pieces(self, texts: pa.Array) -> Iterator[tuple[int, str]]:
        """Yield (text index, normalized chunk). A chunk's last order - 1 characters only complete its final n-grams."""
        overlap = self.order - 1
        for text_index, raw in enumerate(texts):
            normalized = (
                b" ".join(raw.as_py().translate(_BLANK_NON_LETTERS).split())
                .decode(errors="replace")
                .lower()
            )
            if any(map(str.isalpha, normalized)):
                padded = " " + normalized + " " * overlap
                for start in range(0, len(padded) - overlap, _BLOCK_CHARS):
                    yield text_index, padded[start : start + _BLOCK_CHARS + overlap]

    def _hashed(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        sizes = np.array([len(chunk) for chunk in chunks]) - (self.order - 1)
        starts = np.arange(sizes.sum()) + np.repeat(
            np.arange(len(chunks)) * (self.order - 1), sizes
        )
        state = np.ones(len(starts), np.uint32)
        buckets = np.empty((self.order, len(starts)), np.intp)
        for offset in range(self.order):
            state = ((state >> 15) ^ state ^ code_points[offset:][starts]) * _MULTIPLIER
            buckets[offset] = state >> (32 - self.hash_bits)
        return sizes, buckets


@dataclass(frozen=True)
class LanguageModel:
    features: NgramFeatures
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each UTF-8 text's most likely language and its tempered posterior, breaking ties alphabetically."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            log_scores = np.tile(self.log_priors, (len(texts), 1))
            n_ngrams = np.zeros(len(texts), np.int64)
            for text_indices, sizes, buckets in self.features.sparse_blocks(texts):
                starts = np.cumsum(sizes) - sizes
                position_log_probs = (
                    row[buckets].sum(axis=0) for row in self.log_probabilities
                )
                chunk_log_probs = [
                    np.add.reduceat(terms, starts, dtype=float)
                    for terms in position_log_probs
                ]
                np.add.at(log_scores, text_indices, np.transpose(chunk_log_probs))
                np.add.at(n_ngrams, text_indices, sizes * self.features.order)
            has_ngrams = n_ngrams > 0
            log_scores = log_scores[has_ngrams] / np.maximum(
                n_ngrams[has_ngrams, None] / INDEPENDENT_NGRAMS, 1
            )
            labels[has_ngrams] = log_scores.argmax(axis=1)
            scores[has_ngrams] = 1 / np.exp(
                log_scores - log_scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.01
) -> LanguageModel:
    """Train on the `text` of every row with a non-null `lang`. Rows are not deduplicated.

    `smoothing` is the fraction of each language's probability mass that is spread uniformly over all buckets,
    so an unseen n-gram favors no language. A model with no usable training data labels every text `und`.
    """
    require_number("smoothing", smoothing, 1e-12, 1)
    labeled_docs = docs.where(col("lang").isNotNull())
    n_buckets = 2**features.hash_bits
    n_languages = labeled_docs.select("lang").distinct().count()
    if n_languages * n_buckets * np.float32().nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {n_languages} languages is too large to broadcast; use fewer hash_bits"
        )

    examples = labeled_docs.select(
        col("lang").cast("string"), or_blank("text").cast("binary").alias("text")
    )
    partial_counts = examples.mapInArrow(
        partial(_count_ngrams, features=features), "lang string, bucket int, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = pc.unique(totals["lang"]).sort()
    counts = np.zeros((len(languages), n_buckets + 1))
    counts[
        np.asarray(pc.index_in(totals["lang"], languages)), np.asarray(totals["bucket"])
    ] = totals["n"]
    n_texts = counts[:, _DOC_COUNT_BUCKET]
    counts = counts[:, :n_buckets]
    probabilities = (1 - smoothing) * counts / counts.sum(
        axis=1, keepdims=True
    ) + smoothing / n_buckets
    log_priors = np.log(n_texts / n_texts.sum())
    log_probabilities = np.log(probabilities).astype(np.float32)
    return LanguageModel(
        features, tuple(languages.to_pylist()), log_priors, log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on `text`.

    The score is near 1 for plain text in one of the model's languages, lower for mixed or unknown languages
    regardless of text length, and 0 for `und`.
    """
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    build_model = partial(
        LanguageModel, model.features, model.languages, model.log_priors
    )

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return build_model(broadcast_log_probs.value).predict(texts)

    prediction_col = unique_column_name(docs, "guess")
    predictions = docs.withColumn(
        prediction_col, predict(or_blank("text").cast("binary"))
    )
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], features: NgramFeatures
) -> Iterator[pa.RecordBatch]:
    n_buckets = 2**features.hash_bits
    counts_by_language = defaultdict(partial(np.zeros, n_buckets + 1, np.int64))
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            counts = counts_by_language[language.as_py()]
            seen_indices = set()
            for text_indices, _, buckets in features.sparse_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                counts[:n_buckets] += np.bincount(buckets.ravel(), minlength=n_buckets)
                seen_indices.update(text_indices.tolist())
            counts[_DOC_COUNT_BUCKET] += len(seen_indices)
    for language, counts in counts_by_language.items():
        bucket_ids = np.flatnonzero(counts).astype(np.int32)
        bucket_ids[bucket_ids == n_buckets] = _DOC_COUNT_BUCKET
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(bucket_ids)),
                "bucket": bucket_ids,
                "n": counts[bucket_ids],
            }
        )
