"""Collocation mining from exact n-gram counts.

Each word in the corpus starts one *path*: its language followed by the words from that position, up to the maximum
phrase length. A phrase's count is the number of paths with that prefix. Each text shard sorts its paths and builds a
count transducer. The transducers are range-partitioned by prefix, then unioned within each range, summing their
weights. N-grams are therefore shuffled only as compressed automata, and only frequent ones become rows.
Candidate subphrases are also built into automata and composed with the count transducers to look up their counts.

Range bounds come from a sample of paths, which affects partition balance but never the counts. A bound may fall
within the paths of a single language, word or phrase, so even a hot key is spread across tasks.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import Ragged, iter_text_slices, word_spans
from ledgerloom.llm.transducers import CountTransducer, Paths, dictionary_encode_words
from ledgerloom.operators.ranking import top_k, with_rank
from ledgerloom.operators.skew import salt_hot_keys, skew_join
from ledgerloom.storage.scratch import materialize, staged

UNKNOWN_LANGUAGE = "und"
# Phrases never span these delimiters.
PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    PIECE_DELIMITERS + b"\t", b"\n" * len(PIECE_DELIMITERS) + b" "
).lower()
# Every task holds the range bounds, so cap their number and truncate their words to this many bytes.
_MOST_RANGES, _BOUND_WORD_BYTES = 1 << 20, 24
# Approximate sample size per range: the number of paths, and the bytes of text they are sampled from.
_SAMPLED_PATHS = 64
_SAMPLED_BYTES = 128 << 10
_BYTES_PER_WORD = 6
_TRANSDUCER_SCHEMA = "first_range int, transducer binary"

# DuckDB SQL equivalent of `CollocationMiner().mine` on the `documents` table.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 3])) AS words FROM pieces
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, words[:unnest(range(1, len(words) + 1))] AS words FROM starts) GROUP BY ALL HAVING f >= 30
), insides AS MATERIALIZED (
    SELECT lang, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS inside, words AS longer, f
    FROM counts
), absorbed AS (
    SELECT lang, words
    FROM (SELECT lang, inside AS words, max(f) AS most FROM insides WHERE len(inside) < len(longer) GROUP BY ALL)
    JOIN counts USING (lang, words) WHERE 100 * most >= 80 * f
), cuts AS MATERIALIZED (
    SELECT lang, array_to_string(words, ' ') AS phrase, f AS a, k, words[:k] AS head, words[k + 1:] AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, words))
), scored AS (
    SELECT lang, phrase, a, l, r, CAST(2000000 * CAST(a AS HUGEINT) // (l + r) AS BIGINT) AS score
    FROM cuts LEFT JOIN counts heads(lang, head, l) USING (lang, head)
        LEFT JOIN counts tails(lang, tail, r) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


@dataclass(frozen=True)
class CollocationMiner:
    """Ranks each language's phrases of 2 to `max_words` words that occur at least `min_count` times.

    Texts are ASCII-lowercased, split into segments on `PIECE_DELIMITERS`, then split into words on spaces and tabs.
    Occurrences may overlap. Null text is treated as empty, a null `lang` becomes `UNKNOWN_LANGUAGE`, and duplicate rows
    are all counted. Texts are never truncated, other columns are ignored, and an empty table yields no rows.

    A task holds the paths for about `task_bytes` of text, or for one larger document. It splits them into at most
    `fan_out` partitions, so a corpus with more ranges takes several shuffle rounds. Neither setting affects the result.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    per_language: int = 2000
    task_bytes: int = 6 << 20
    fan_out: int = 8192

    def __post_init__(self):
        if min(self.max_words, self.fan_out) < 2:
            raise ValueError("max_words and fan_out must be at least 2")

    def mine(self, docs: DataFrame) -> DataFrame:
        """Return the top `per_language` phrases for each `lang`, with `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

        `a` is the phrase count, `l` and `r` are its left and right subphrase counts, and `n` is the language's total
        word count. The score is the minimum Dice coefficient over all splits, in millionths, rounded down; the
        earliest split is used on ties. A phrase is excluded if a single longer candidate containing it has at least
        `absorbed_percent` percent of its count. Equal scores are ranked by descending count, then by byte order.
        """
        lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
        # Prefix a space so that even an empty language code differs from the empty padding word.
        texts = docs.select(concat(lit(" "), lang).alias("lang"), "text").filter(
            col("text").isNotNull()
        )
        bounds = self._bounds(texts)
        with (
            staged(self._frequent(texts, bounds), "frequent-phrases") as frequent,
            staged(
                _split_candidates(self._candidates(frequent), bounds), "phrase-parts"
            ) as subphrases,
            staged(
                _score_weakest_splits(self._looked_up(subphrases, frequent)),
                "collocations",
            ) as scored,
        ):
            ranked = top_k(
                scored,
                ["lang"],
                [desc("score"), desc("a"), "phrase"],
                self.per_language,
                "rank",
            )
            totals = frequent.filter(size("path") == 1).select(
                _language(), col("count").alias("n")
            )
            output_columns = (
                "lang",
                col("rank").cast("long"),
                "phrase",
                "a",
                "l",
                "r",
                "n",
                "score",
            )
            return materialize(
                skew_join(ranked, totals, ["lang"]).select(*output_columns),
                "top-collocations",
            )

    def _bounds(self, texts: DataFrame) -> Paths:
        """Sample paths to compute the sorted lower bounds of all ranges after the first."""
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
        parallelism = texts.sparkSession.sparkContext.defaultParallelism
        num_ranges = min(
            max(math.ceil(total_bytes / self.task_bytes), parallelism), _MOST_RANGES
        )
        sampled_bytes = min(total_bytes, num_ranges * _SAMPLED_BYTES)
        stride = max(
            1, sampled_bytes // (_BYTES_PER_WORD * _SAMPLED_PATHS * num_ranges)
        )

        def sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for paths in self._shards(batches):
                yield pa.record_batch(
                    {"path": paths[len(paths) % stride :: stride].to_lists()}
                )

        sampled_paths = texts.sample(sampled_bytes / total_bytes, seed=0).mapInArrow(
            sample_paths, "path array<binary>"
        )
        truncated = transform(
            "path", lambda word: substring(word, 1, _BOUND_WORD_BYTES)
        )
        with staged(
            sampled_paths.select(truncated.alias("path"), lit(0).alias("all")),
            "sampled-paths",
        ) as sample:
            step = sample.count() // num_ranges + 1
            boundary_rows = with_rank(sample, ["all"], ["path"], "rank", "long").filter(
                col("rank") % step == 0
            )
            bounds = self._paths_of(boundary_rows.toArrow()["path"])
        return bounds[bounds.order()]

    def _frequent(self, texts: DataFrame, bounds: Paths) -> DataFrame:
        """Return `path`, `count` and `range` for each language and phrase that occurs at least `min_count` times."""
        span = 1
        while span * self.fan_out <= len(bounds):
            span *= self.fan_out
        transducers = texts.mapInArrow(
            partial(self._count_shards, bounds=bounds, span=span), _TRANSDUCER_SCHEMA
        )
        while span > 1:
            transducers = self._refined(transducers, bounds, span)
            span //= self.fan_out

        def find_frequent_prefixes(group: pa.Table) -> pa.Table:
            prefixes = _union_transducers(group).heavy_prefixes(self.min_count)
            return pa.concat_tables(
                pa.table({"path": paths.to_lists(), "count": counts})
                for paths, counts in prefixes
            )

        # Repartition explicitly to prevent coalescing: compressed automata take far more work than their size suggests.
        ranges = transducers.repartition(len(bounds) + 1, "first_range").groupBy(
            "first_range"
        )
        partial_counts = ranges.applyInArrow(
            find_frequent_prefixes, "path array<binary>, count long"
        )
        totals = (
            partial_counts.groupBy("path")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") >= self.min_count)
        )
        return totals.withColumn("range", _range_id("path", bounds))

    def _count_shards(
        self, batches: Iterator[pa.RecordBatch], bounds: Paths, span: int
    ) -> Iterator[pa.RecordBatch]:
        for paths in self._shards(batches):
            yield self._cut(
                CountTransducer.of(paths, np.ones(len(paths), np.int8)), bounds, 0, span
            )

    def _refined(self, transducers: DataFrame, bounds: Paths, span: int) -> DataFrame:
        """Hash transducers covering `span` ranges into `span` buckets, union each and split it into narrower spans."""

        def merge_and_split(group: pa.Table) -> pa.Table:
            return pa.table(
                self._cut(
                    _union_transducers(group),
                    bounds,
                    group["first_range"][0].as_py(),
                    span // self.fan_out,
                )
            )

        bucketed = transducers.withColumn(
            "lot", pmod(xxhash64("transducer"), lit(span))
        )
        return bucketed.groupBy("first_range", "lot").applyInArrow(
            merge_and_split, _TRANSDUCER_SCHEMA
        )

    def _cut(
        self, transducer: CountTransducer, bounds: Paths, first_range: int, span: int
    ) -> pa.RecordBatch:
        """Split a transducer into partitions of `span` ranges each, starting at `first_range`."""
        inner_bounds = bounds[
            first_range + span - 1 : first_range + span * self.fan_out - 1 : span
        ].trimmed()
        rows = [
            (first_range + index * span, part.to_bytes())
            for index, part in transducer.split(inner_bounds)
        ]
        row_type = pa.struct({"first_range": pa.int32(), "transducer": pa.binary()})
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def _shards(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Paths]:
        buffer, buffered_bytes = [], 0
        for batch in iter_text_slices(batches):
            buffer.append(_text_paths(batch, self.max_words))
            buffered_bytes += max(
                batch["text"].nbytes, _BYTES_PER_WORD * len(buffer[-1])
            )
            if buffered_bytes >= self.task_bytes:
                shard = Paths.joined(buffer)
                buffer = []
                buffered_bytes = 0
                yield shard
        if buffer:
            yield Paths.joined(buffer)

    def _candidates(self, frequent: DataFrame) -> DataFrame:
        """Return the `path` and count `a` of each phrase not subsumed by a longer one."""
        phrases = frequent.filter(size("path") > 2).select(
            "path", col("count").alias("a")
        )
        # Checking one-word extensions is enough, since longer superphrases cannot be more frequent.
        num_words = size("path") - 1
        subphrase = explode(array(_words(1, num_words - 1), _words(2, num_words - 1)))
        superphrase_counts = phrases.filter(num_words > 2).select(
            subphrase.alias("path"), "a"
        )
        superphrase_counts = superphrase_counts.groupBy("path").agg(
            F.max("a").alias("most")
        )
        is_subsumed = (
            col("most").cast("decimal(20)") * 100
            >= col("a").cast("decimal(20)") * self.absorbed_percent
        )
        return (
            phrases.join(superphrase_counts, "path", "left")
            .filter(col("most").isNull() | ~is_subsumed)
            .drop("most")
        )

    def _looked_up(self, subphrases: DataFrame, frequent: DataFrame) -> DataFrame:
        """Look up each subphrase's `count`. It occurs at least as often as its phrase, so it is always in `frequent`."""

        def lookup_counts(queries: pa.Table, lookup: pa.Table) -> pa.Table:
            transducer = CountTransducer.of(
                self._paths_of(lookup["known"]), lookup["count"].to_numpy()
            )
            query_paths = self._paths_of(queries["part"])
            order = query_paths.order()
            acceptor = CountTransducer.from_sorted(
                query_paths[order], np.ones(len(order), np.int8)
            )
            counts = np.repeat(acceptor.compose(transducer), acceptor.weights)
            return (
                queries.select(["path", "a", "cut", "side"])
                .take(order)
                .append_column("count", pa.array(counts))
            )

        queries, lookup, keys = salt_hot_keys(
            subphrases, frequent.withColumnRenamed("path", "known"), ["range"]
        )
        schema = "path array<binary>, a long, cut int, side int, count long"
        return (
            queries.groupBy(*keys)
            .cogroup(lookup.groupBy(*keys))
            .applyInArrow(lookup_counts, schema)
        )

    def _paths_of(self, column: pa.ChunkedArray) -> Paths:
        return Paths.from_lists(column.combine_chunks(), self.max_words + 1)


def _text_paths(batch: pa.RecordBatch, max_words: int) -> Paths:
    """Build one path for each word in the batch."""
    raw = Ragged.from_arrow(batch["text"])
    normalized = raw.values.tobytes().translate(_NORMALIZATION_TABLE)
    text = Ragged(np.frombuffer(normalized, np.uint8), raw.offsets)
    starts, lengths = word_spans(text)
    words = Ragged.from_counts(
        np.frombuffer(normalized.translate(None, b" \n"), np.uint8), lengths
    ).to_arrow()
    alphabet, codes = dictionary_encode_words(
        pa.concat_arrays([words, batch["lang"].cast(pa.binary())])
    )
    codes, languages = np.split(codes, [len(words)])
    segment_ids = starts.rows + np.searchsorted(
        np.flatnonzero(text.values == ord("\n")), starts.values
    )
    labels = np.zeros((max_words + 1, len(words)), np.int32)
    labels[0], labels[1] = languages[starts.rows], codes
    for offset in range(1, max_words):
        labels[offset + 1, :-offset] = np.where(
            segment_ids[offset:] == segment_ids[:-offset], codes[offset:], 0
        )
    return Paths(alphabet, labels)


def _union_transducers(group: pa.Table) -> CountTransducer:
    return CountTransducer.union(
        [CountTransducer.from_bytes(blob.as_py()) for blob in group["transducer"]]
    )


def _range_id(path_column: str, bounds: Paths) -> Column:
    @arrow_udf("int")
    def prefix_range(paths: pa.Array) -> pa.Array:
        return pa.array(
            Paths.from_lists(paths, len(bounds.labels)).places_among(bounds, "right"),
            pa.int32(),
        )

    return prefix_range(path_column)


def _language() -> Column:
    return substr(col("path")[0].cast("string"), lit(2)).alias("lang")


def _words(start: Column | int, count: Column) -> Column:
    """Return the path of the subphrase with `count` words, beginning at the 1-based position `start`."""
    return concat(F.slice("path", 1, 1), F.slice("path", start + 1, count))


def _split_candidates(candidates: DataFrame, bounds: Paths) -> DataFrame:
    """Emit one row per split point (`cut`) and `side`, with the subphrase (`part`) and the `range` holding its count."""
    split = col("cut")
    num_words = size("path") - 1
    splits = candidates.withColumn("cut", explode(sequence(lit(1), num_words - 1)))
    subphrases = splits.select(
        "*",
        posexplode(array(_words(1, split), _words(split + 1, num_words - split))).alias(
            "side", "part"
        ),
    )
    return subphrases.withColumn("range", _range_id("part", bounds))


def _score_weakest_splits(subphrases: DataFrame) -> DataFrame:
    side_counts = (
        F.max(when(col("side") == side, col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    score = expr(
        "CAST(a AS DECIMAL(20)) * 2000000 DIV (CAST(l AS DECIMAL(20)) + r)"
    ).alias("score")
    splits = (
        subphrases.repartition("path").groupBy("path", "a", "cut").agg(*side_counts)
    )
    weakest = splits.groupBy("path", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    phrase = array_join(F.slice("path", 2, size("path")).cast("array<string>"), " ")
    return weakest.select(
        _language(),
        phrase.alias("phrase"),
        "a",
        "weakest.l",
        "weakest.r",
        "weakest.score",
    )
