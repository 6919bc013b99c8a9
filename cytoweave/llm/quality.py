"""Document quality rules, with results stored as a failure bitmask.

Each text is scanned once. Its metrics and one bit per failed rule are stored in a narrow results
table. A policy is a versioned set of rules, so changing the policy or measuring a rule's impact
only needs bitwise operations on that table, without rescanning the texts.

All metrics are computed per row with built-in functions, in O(n log n) for n words, with no shuffle.
A null or empty text has no words and fails `too_few_words`. Duplicate rows each get the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cytoweave.arguments import require_choice
from cytoweave.functions.arrays import let
from cytoweave.llm.documents import SPACES, or_blank, extract_words

REPEAT_WINDOW = 5

# Each rule is a predicate on a text's metrics that is true when the text fails. A rule's position
# determines its bit in stored results, so new rules must be appended at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 10,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "few_letters": lambda m: 100 * m.n_letters < 40 * m.word_chars,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "few_sentences": lambda m: 100 * m.n_closed_lines < 12 * m.n_lines,
    "too_many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

# Characters that end a sentence or a quotation.
_TERMINAL_PUNCTUATION = ".!?\"'”’»。！？"


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of quality rules. A document is kept only if it passes all of `rules`."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        for rule in self.rules:
            require_choice("rule", rule, RULES)

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self, failed_rules: Column) -> Column:
        return failed_rules.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "few_letters",
        "mostly_capitals",
        "odd_word_length",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1",
    (*STANDARD_POLICY.rules, "repeated_lines", "few_sentences", "too_many_words"),
)


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return each row's doc_id, the metrics from `measure`, and the `failed_rules` and `checked_rules` bitmasks."""
    result = let(
        measure("text"),
        lambda m: m.withField("failed_rules", _build_failure_bitmask(m)),
    )
    checked_mask = lit(sum(RULE_BITS.values())).cast("bigint")
    return docs.select(
        "doc_id", inline(array(result)), checked_mask.alias("checked_rules")
    )


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add `kept` and `policy_version`. `kept` is null if it depends on a rule added after the row was evaluated."""
    all_rules_checked = col("checked_rules").bitwiseAND(policy.mask) == policy.mask
    is_kept = policy.keeps(col("failed_rules")) & when(all_rules_checked, True)
    return rule_results.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def filter_documents(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, using a single scan and leaving the columns unchanged."""
    return docs.where(policy.keeps(let(measure("text"), _build_failure_bitmask)))


def ablate_rules(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words whose outcome depends only on it.

    The latter would be recovered by removing the rule from the policy, or dropped by adding it.
    """
    counts_by_mask = rule_results.groupBy("failed_rules").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = array(
        *[
            struct(lit(name).alias("rule"), lit(bit).alias("bit"))
            for name, bit in RULE_BITS.items()
        ]
    )
    failed, bit = col("failed_rules"), col("bit")
    is_only_failure = failed.bitwiseAND(bit.bitwiseOR(policy.mask)) == bit
    in_policy = bit.bitwiseAND(policy.mask) != 0
    by_rule = counts_by_mask.select("*", inline(rules)).groupBy(
        "rule", in_policy.alias("in_policy")
    )
    return by_rule.agg(
        F.sum(when(failed.bitwiseAND(bit) != 0, col("n_docs")).otherwise(0)).alias(
            "n_failing"
        ),
        F.sum(when(is_only_failure, col("n_docs")).otherwise(0)).alias("n_decided"),
        F.sum(when(is_only_failure, col("n_words")).otherwise(0)).alias(
            "words_decided"
        ),
    )


def measure(text: Column | str) -> Column:
    """Return a struct of text metrics. Words are split on ASCII whitespace, and blank lines are ignored.

    Fields: n_words; word_chars, n_letters, n_capitals and n_symbols (any of #*$%&|<>), in code points; n_lines;
    n_dup_lines (duplicates of an earlier line); n_closed_lines (lines ending in terminal punctuation); and
    n_repeat_words (words covered by a 5-gram that occurs more than once).
    """

    def build_metrics(words: Column, chars: Column, lines: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(chars) - length(regexp_replace(chars, pattern, ""))

        punctuated_lines = F.filter(
            lines,
            lambda line: right(btrim(line, lit(SPACES)), lit(1)).isin(
                *_TERMINAL_PUNCTUATION
            ),
        )
        metrics = {
            "n_words": size(words),
            "word_chars": length(chars),
            "n_symbols": count_matching_chars("[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_passage_words(words),
            "n_letters": length(regexp_replace(chars, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_lines": size(lines),
            "n_closed_lines": size(punctuated_lines),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in metrics.items()]
        )

    non_blank_lines = F.filter(
        split(or_blank(text), "\n"), lambda line: btrim(line, lit(SPACES)) != ""
    )
    return let(
        struct(extract_words(text).alias("words"), non_blank_lines.alias("lines")),
        lambda parts: let(
            concat_ws("", parts.words),
            lambda chars: build_metrics(parts.words, chars, parts.lines),
        ),
    )


def _build_failure_bitmask(measurements: Column) -> Column:
    return sum(
        when(predicate(measurements), RULE_BITS[name]).otherwise(0)
        for name, predicate in RULES.items()
    ).cast("bigint")


def _count_repeated_passage_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Most texts have no duplicate n-gram hashes and skip the sort and comparison."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == get(sorted_ngrams, index - 1).text) | (
                ngram.text == get(sorted_ngrams, index + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = transform(
            duplicate_starts,
            lambda start, i: least(
                start - get(duplicate_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, n: total + n)

    n_ngrams = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_ngrams - 1)
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        when(n_ngrams < 2, 0)
        .when(size(array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )
