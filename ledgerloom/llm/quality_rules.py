"""Rule-based quality filtering with a per-document bitmask of failed rules.

Texts are scanned once to compute metrics and evaluate every rule. The resulting table (the ledger) stores the
metrics and one bit per failed rule, so applying another policy or running rule ablations never rescans the text.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import WORD_PATTERN, let, index_range, split_words

REPEAT_WINDOW = 5
_START_BITS = 31


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


# A rule's position determines its bit in stored ledgers, so append new rules at the end.
RULES: dict[str, Callable[[], Column]] = {
    "too_few_words": lambda: col("n_words") < 10,
    "repeated_phrases": lambda: _exceeds_percent("n_repeat_words", 20, "n_words"),
    "many_symbols": lambda: _exceeds_percent("n_symbols", 30, "n_words"),
    "repeated_lines": lambda: _exceeds_percent("n_dup_lines", 30, "n_lines"),
    "odd_word_length": lambda: ~col("word_chars").between(
        2 * col("n_words"), 15 * col("n_words")
    ),
    "mostly_capitals": lambda: _exceeds_percent("n_capitals", 60, "n_letters"),
    "few_letters": lambda: 2 * col("n_letters") < col("word_chars"),
}


def rule_bitmask(*rules: str) -> int:
    """Return the combined bitmask of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """A versioned rule set: a document is kept if it passes all `rules`."""

    version: str
    rules: tuple[str, ...]

    @property
    def violations(self) -> Column:
        """A ledger row's failure bits, masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(rule_bitmask(*self.rules))

    @property
    def keeps(self) -> Column:
        """Whether a ledger row passes this policy."""
        return self.violations == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
PROSE_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "few_letters",
    ),
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, text metrics and `failure_bits` for each input row.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts the
    words covered by 5-grams that occur more than once. A null or empty text has all metrics at 0 and
    fails only `too_few_words`. Rows are evaluated independently, so null and duplicate ids are preserved.
    Texts are never truncated, other columns are dropped, and an empty input produces no rows.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id",
        coalesce(text, lit("")).alias("text"),
        split_words(text).alias("words"),
        F.filter(
            split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": size(lines),
        "n_letters": length(text) - length(regexp_replace(text, r"[\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    doc_metrics = tokenized.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    bits = (
        when(predicate(), rule_bitmask(rule)).otherwise(0).cast("long")
        for rule, predicate in RULES.items()
    )
    return doc_metrics.withColumn(
        "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def apply_policy(ledger: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the `kept`, `failed_rules` and `policy_version` columns for `policy` to the ledger."""
    failed_rules = [
        when(policy.violations.bitwiseAND(rule_bitmask(rule)) != 0, rule)
        for rule in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": policy.keeps,
            "failed_rules": array_compact(array(*failed_rules).cast("array<string>")),
            "policy_version": lit(policy.version),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """For each policy and rule, count the failing documents and the documents and words regained by disabling it.

    The ledger is first aggregated by failure bitmask, so later steps process only a few rows. An
    empty ledger produces no rows.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    cases = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            lit(rule_bitmask(rule)).cast("long").alias("bit"),
            policy.violations.alias("violations"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    violations = col("violations")
    bit = col("bit")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("docs", "words", inline(array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", violations == 0).alias("kept_docs"),
            sum_if("docs", violations.bitwiseAND(bit) != 0).alias("failing_docs"),
            sum_if("docs", violations == bit).alias("regained_docs"),
            sum_if("words", violations == bit).alias("regained_words"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as integers that pack a hash and a start index; only those with equal hashes are compared as text.
    """

    def get_ngram(start):
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_ngram(start):
        return shiftleft(xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(start)

    def unpack_ngram(packed):
        start = packed.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts):
        increments = transform(
            starts,
            lambda start, index: least(
                start - get(starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    packed_ngrams = transform(
        index_range(size(words) - (REPEAT_WINDOW - 1)), pack_ngram
    )
    candidates = _filter_duplicate_entries(
        packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    duplicates = _filter_duplicate_entries(
        transform(candidates, unpack_ngram), lambda entry: entry.phrase
    )
    return let(sort_array(duplicates.start), count_covered_words)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose `key` occurs more than once. Sorting the entries must also sort them by `key`."""

    def keep_adjacent_duplicates(sorted_entries):
        def is_duplicate(entry, index):
            return (key(get(sorted_entries, index - 1)) == key(entry)) | (
                key(get(sorted_entries, index + 1)) == key(entry)
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_adjacent_duplicates)
