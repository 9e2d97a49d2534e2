"""Corpus-wide line deduplication: uses winnowing to remove repeated runs and long or frequent single lines.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes each n-gram of lines and keeps the minimum hash of each
window as a fingerprint, so identical runs of the required length are guaranteed to share one. Only
fingerprints are joined. Each match is expanded over the surrounding lines to every full run that contains it,
and all but the first occurrence of a run are removed. Overlapping runs together cover the longest match, so
no pairwise comparison is needed. A single line is a run of length one: its window contains one hash, which
is therefore a fingerprint, and it follows the same code path as longer runs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    forall,
    get,
    inline,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import WHITE_SPACE, WORD_PATTERN, let, index_range
from ledgerloom.llm.frames import (
    DOC_KEY,
    join_results,
    doc_key,
    with_shuffle_hash_hint,
    keyed_texts,
    with_group_summary,
)
from ledgerloom.storage.scratch import materialize, staged


@dataclass(frozen=True)
class SingleLineThresholds:
    """Thresholds for treating a single repeated line as a duplicate rather than a coincidence.

    The line needs at least `min_chars` characters or `min_places` occurrences in the corpus, including the first.
    """

    min_chars: int = 20
    min_places: int = 5


DEFAULT_SINGLE_LINE_THRESHOLDS = SingleLineThresholds()


def find_repeated_spans(
    docs: DataFrame,
    run_length: int,
    ngram_size: int,
    line_thresholds: SingleLineThresholds | None,
) -> DataFrame:
    """Return the `spans` (`start` to `end`) of previously seen runs and lines for each `doc_id` and `version`.

    Only lines containing a word are counted. A fingerprint covers `ngram_size` lines, which affects performance
    but not the result: smaller n-grams produce fewer fingerprints but more spurious matches.
    """
    if not 1 <= ngram_size <= run_length:
        raise ValueError("gram_lines must be between 1 and run_lines")
    windows = (
        {(run_length, ngram_size), (1, 1)}
        if line_thresholds
        else {(run_length, ngram_size)}
    )
    winnowed = let(
        _line_hashes(line_thresholds),
        lambda hashes: concat(*(_fingerprints(hashes, *window) for window in windows)),
    )
    position = struct(*DOC_KEY, "start")
    count_agg = {"places": count("*")}
    is_repeated = col("places") > 1
    is_duplicate = is_repeated & (col("length") == run_length)
    if line_thresholds:
        is_duplicate |= is_repeated & (
            col("is_long") | (col("places") >= line_thresholds.min_places)
        )
    run_key = ["length", "run", "is_long"]
    with (
        staged(
            keyed_texts(docs).dropna().select(*DOC_KEY, inline(winnowed)),
            "fingerprints",
        ) as fingerprints,
        with_group_summary(
            fingerprints, ["length", "fingerprint"], count_agg, is_repeated
        ) as matches,
        # Deduplicate so that duplicate rows of one document do not inflate its line frequencies.
        staged(_expand_matches(matches).distinct(), "runs") as runs,
        with_group_summary(
            runs, run_key, count_agg | {"earliest": F.min(position)}, is_duplicate
        ) as repeated_runs,
    ):
        span = struct("start", (col("start") + col("length") - 1).alias("end"))
        duplicates = repeated_runs.filter(position > col("earliest"))
        return materialize(
            duplicates.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans")),
            "repeated-spans",
        )


def remove_repeated_lines(
    docs: DataFrame,
    run_length: int = 2,
    ngram_size: int = 1,
    line_thresholds: SingleLineThresholds | None = DEFAULT_SINGLE_LINE_THRESHOLDS,
) -> DataFrame:
    """Remove repeated lines from `text` and add an `n_removed_lines` column.

    A run is `run_length` consecutive lines containing a word, compared after trimming whitespace. It is removed,
    along with any blank lines inside it, if it also starts earlier in the same text or in a document with a
    smaller id. The same applies to single lines that meet `line_thresholds`; pass None to disable this.
    All other text is preserved byte for byte. Every row is returned: null texts stay null and rows with a
    null id are excluded from matching. Rows with the same id and text are treated as one document;
    different texts that share an id are ordered by hash.
    Texts are never truncated, other columns pass through, and empty input produces empty output.
    """

    def build_columns(row: Column, result: Column) -> dict[str, Column]:
        line_count_diff = size(split(row.text, "\n")) - size(
            _lines_outside_spans(row.text, result.spans)
        )
        num_removed = when(result.isNull(), 0).otherwise(line_count_diff).cast("long")
        return {"text": _deduplicated_text(row, result), "n_removed_lines": num_removed}

    return join_results(
        docs,
        with_shuffle_hash_hint(
            find_repeated_spans(docs, run_length, ngram_size, line_thresholds)
        ),
        doc_key(),
        build_columns,
    )


def drop_repeated_lines(
    docs: DataFrame,
    run_length: int = 2,
    ngram_size: int = 1,
    line_thresholds: SingleLineThresholds | None = DEFAULT_SINGLE_LINE_THRESHOLDS,
) -> DataFrame:
    """Like `remove_repeated_lines`, but add no column and drop documents that lose all their words."""
    return join_results(
        docs,
        with_shuffle_hash_hint(
            find_repeated_spans(docs, run_length, ngram_size, line_thresholds)
        ),
        doc_key(),
        columns=lambda row, result: {"text": _deduplicated_text(row, result)},
        keep=lambda row, result: result.isNull()
        | _deduplicated_text(row, result).rlike(WORD_PATTERN),
    )


def _line_hashes(line_thresholds: SingleLineThresholds | None) -> Column:
    """Hash each trimmed line of `text` that contains a word. The lowest bit flags long lines."""

    def hash_line(line):
        is_long = (
            length(line) >= line_thresholds.min_chars if line_thresholds else lit(False)
        )
        return xxhash64(line).bitwiseAND(-2).bitwiseOR(is_long.cast("long"))

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    return transform(
        transform(lines, lambda line: btrim(line, lit(WHITE_SPACE))), hash_line
    )


def _fingerprints(hashes: Column, run_length: int, ngram_size: int) -> Column:
    """Select each run's minimum n-gram hash, with a `context` from line `first` covering all runs that contain it."""
    max_offset = run_length - ngram_size

    def winnow(ngrams):
        def find_min_index(start):
            window = F.slice(ngrams, start + 1, max_offset + 1)
            return (start + array_position(window, array_min(window)) - 1).cast("int")

        def build_fingerprint(line_idx):
            context_indices = sequence(
                line_idx - max_offset, line_idx + ngram_size + max_offset - 1
            )
            context = transform(context_indices, lambda i: get(hashes, i))
            fields = {
                "length": lit(run_length),
                "fingerprint": ngrams[line_idx],
                "first": line_idx - max_offset,
                "context": context,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(
            array_distinct(
                transform(index_range(size(ngrams) - max_offset), find_min_index)
            ),
            build_fingerprint,
        )

    starts = index_range(size(hashes) - ngram_size + 1)
    return let(
        transform(
            starts, lambda start: xxhash64(F.slice(hashes, start + 1, ngram_size))
        ),
        winnow,
    )


def _expand_matches(matches: DataFrame) -> DataFrame:
    """Expand each matched fingerprint into every full run that contains it.

    The fingerprint column is dropped so that later stages do not stay partitioned on it and skew on hot keys.
    """
    shifted = matches.withColumn(
        "shift", explode(index_range(size("context") - col("length") + 1))
    )
    run = F.slice("context", col("shift") + 1, col("length"))
    return shifted.filter(forall(run, lambda line_hash: line_hash.isNotNull())).select(
        *DOC_KEY,
        "length",
        xxhash64(run).alias("run"),
        (get(run, 0).bitwiseAND(1) == 1).alias("is_long"),
        (col("first") + col("shift")).alias("start"),
    )


def _deduplicated_text(row: Column, result: Column) -> Column:
    deduplicated = array_join(_lines_outside_spans(row.text, result.spans), "\n")
    return when(result.isNull(), row.text).otherwise(deduplicated)


def _lines_outside_spans(text: Column, spans: Column) -> Column:
    def expand_spans(non_blank_indices):
        return flatten(
            transform(
                spans,
                lambda span: sequence(
                    non_blank_indices[span.start], non_blank_indices[span.end]
                ),
            )
        )

    def filter_lines(lines):
        indices = index_range(size(lines))
        removed_indices = let(
            F.filter(indices, lambda i: lines[i].rlike(WORD_PATTERN)), expand_spans
        )
        return transform(array_except(indices, removed_indices), lambda i: lines[i])

    return let(split(text, "\n"), filter_lines)
