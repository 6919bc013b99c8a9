"""Probabilistic domain classification of documents, trained on a table of labels.

The classifier is Bernoulli naive Bayes over marker words, which are strongly associated with one domain.
This feature selection matters: other words correlate with language and length, and would overwhelm the
signal of a domain with few distinctive words. Training and prediction use built-in functions only.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    posexplode_outer,
    sqrt,
    transform,
    xxhash64,
)

from cytoweave.arguments import require_integer
from cytoweave.functions.arrays import array_sum, let
from cytoweave.functions.scalars import or_zero
from cytoweave.llm.documents import document_key, extract_words
from cytoweave.sources.scratch import materialize, materialize_with_metrics

# Maximum number of labeled training rows and of marker words. Both tables are broadcast.
MAX_EXAMPLES = 20_000
MAX_MARKERS = 50_000

# Minimum ratio of a marker's in-domain to out-of-domain frequency, after subtracting two standard errors.
MIN_LIFT = 4


@dataclass(frozen=True)
class DomainClassifier:
    """A trained naive Bayes domain classifier.

    `markers` has (word_hash, evidence) rows, where `evidence` holds the log odds for each domain.
    `intercepts` are the per-domain scores of a text that contains no markers.
    """

    domains: tuple[str, ...]
    intercepts: tuple[float, ...]
    markers: DataFrame


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_markers: int = MAX_MARKERS,
    seed: int = 0,
) -> DomainClassifier:
    """Train on the documents referenced by a seeded sample of up to `max_examples` (doc_id, domain) `labels`.

    Labels are deduplicated, and those with a null field, an unlisted domain or an unknown document are ignored.
    A domain without examples is never predicted. If there are no examples at all, all domains are equally likely.
    """
    require_integer("max_examples", max_examples, 1)
    require_integer("max_markers", max_markers, 1)
    valid_labels = (
        labels.select("doc_id", "domain")
        .dropna()
        .where(col("domain").isin(*domains))
        .distinct()
    )
    sample = materialize(
        valid_labels.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id", "domain").limit(
            max_examples
        )
    )
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    docs_per_domain = array(
        *[count_if(col("domain") == domain) for domain in domains]
    ).alias("n_docs")
    domain_sizes = examples.select(docs_per_domain).first()["n_docs"]

    doc_words = examples.select(
        "domain", explode(array_distinct(extract_words("text"))).alias("word")
    )
    doc_frequencies = doc_words.groupBy(xxhash64("word").alias("word_hash")).agg(
        docs_per_domain
    )
    counts = [col("n_docs")[index] for index in range(len(domains))]
    top_markers = doc_frequencies.withColumn(
        "strength", _marker_strength(counts, domain_sizes)
    ).where("strength > 0")
    top_markers = top_markers.orderBy(desc("strength"), "word_hash").limit(max_markers)

    overall_prob = (sum(counts) + 1) / (sum(domain_sizes) + 2)
    word_probs = [
        (count + overall_prob) / (size + 1) for count, size in zip(counts, domain_sizes)
    ]
    log_odds = array(*[log(prob) - log1p(-prob) for prob in word_probs])
    markers, metrics = materialize_with_metrics(
        top_markers.withColumn("evidence", log_odds),
        **{
            f"absent_{index}": or_zero(F.sum(log1p(-prob)))
            for index, prob in enumerate(word_probs)
        },
    )
    default_intercept = -math.inf if any(domain_sizes) else 0.0
    intercepts = [
        math.log(size) + metrics[f"absent_{index}"] if size else default_intercept
        for index, size in enumerate(domain_sizes)
    ]
    return DomainClassifier(
        tuple(domains), tuple(intercepts), markers.select("word_hash", "evidence")
    )


def predict_domains(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Predict domain probabilities for each document.

    Columns: key, doc_id, n_rows (input rows with that key), n_tokens (word count) and `posterior`, in the order
    of `classifier.domains`. A null or empty text has no tokens and is scored as a text without markers.
    """
    tokenized = docs.select(
        document_key().alias("key"), extract_words("text").alias("words")
    )
    tokenized = tokenized.withColumns(
        {"n_tokens": F.size("words").cast("bigint"), "words": array_distinct("words")}
    )
    doc_words = tokenized.select(
        "key", "n_tokens", posexplode_outer("words").alias("place", "word")
    )
    is_first_position = or_zero("place") == 0
    joined = doc_words.join(
        broadcast(classifier.markers), xxhash64("word") == col("word_hash"), "left"
    )
    n_rows = count_if(is_first_position)
    scores = [
        intercept + or_zero(F.sum(col("evidence")[index])) / n_rows
        for index, intercept in enumerate(classifier.intercepts)
    ]
    scored = joined.where(is_first_position | col("word_hash").isNotNull()).groupBy(
        "key", "n_tokens"
    )
    scored = scored.agg(n_rows.alias("n_rows"), array(*scores).alias("scores"))
    return scored.select(
        "key",
        "key.doc_id",
        "n_rows",
        "n_tokens",
        _softmax(col("scores")).alias("posterior"),
    )


def _marker_strength(counts: list[Column], domain_sizes: list[int]) -> Column:
    """Return the largest margin by which a word's frequency in one domain exceeds MIN_LIFT times that in the others."""
    margins = [
        (count - 2 * sqrt(count)) / size
        - MIN_LIFT * (sum(counts) - count + 1) / (sum(domain_sizes) - size)
        for count, size in zip(counts, domain_sizes)
        if 0 < size < sum(domain_sizes)
    ]
    return array_max(array(lit(0.0), *margins))


def _softmax(scores: Column) -> Column:
    exp_scores = transform(scores, lambda score: exp(score - array_max(scores)))
    return let(
        exp_scores,
        lambda values: array_sum(
            values, lambda total: transform(values, lambda x: x / total)
        ),
    )
