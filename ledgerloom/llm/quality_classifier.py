"""A document classifier trained from few labels by co-training (Blum and Mitchell, 1998).

One logistic regression uses content features and another uses page metadata. In each co-training round both
score all unlabelled documents, and a sample of each one's confident predictions is added to the other's training
set as pseudo-labels. A quarter of the true labels is held out to calibrate each view and to combine the two.
Multiple targets, such as quality and toxicity, are trained in the same scans.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    floor,
    greatest,
    inline,
    lit,
    log,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from ledgerloom.llm.arrays import Ragged, changes, iter_text_slices, explode_structs
from ledgerloom.llm.frames import select_sampled_documents, sample_per_group
from ledgerloom.llm.logistic import (
    fit_logistic,
    fit_sparse_logistic,
    predict_margins,
    sigmoid,
)
from ledgerloom.llm.quality_views import TAG_BUCKETS, TERM_BITS, FeatureViews
from ledgerloom.llm.sparse import ENTRY_DTYPE, SparseRows
from ledgerloom.storage.scratch import staged

# Which view an example trains (the `pupil` column). A true label trains both views or is held out for calibration.
CONTENT, METADATA, BOTH_VIEWS, CALIBRATION = range(4)
# Minimum G statistic between a term and a label; about one term in 10,000 reaches it by chance.
_MIN_G_STATISTIC = 15.0


@dataclass(frozen=True)
class Head:
    """The model for one target: its content feature columns, per-view weights and stacking weights."""

    columns: np.ndarray
    classifiers: tuple[np.ndarray, np.ndarray]
    combination: np.ndarray

    @classmethod
    def undecided(cls, columns: np.ndarray) -> "Head":
        """Return a head that always predicts 0.5, for a target with no training examples."""
        return cls(
            columns,
            (np.zeros(len(columns) + 1), np.zeros(FeatureViews.METADATA_WIDTH + 1)),
            np.zeros(3),
        )

    @classmethod
    def fit(
        cls,
        columns: np.ndarray,
        views: tuple[SparseRows, np.ndarray],
        labels: np.ndarray,
        assignments: np.ndarray,
    ) -> "Head":
        """Fit each view on its assigned examples, apply Platt scaling, and stack the two calibrated margins."""
        held_out = assignments == CALIBRATION
        n_positive = labels[held_out].sum()
        n_negative = (1 - labels[held_out]).sum()
        smoothed_labels = np.where(
            labels[held_out] == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (n_negative + 2),
        )
        classifiers = []
        for view, (features, fit) in enumerate(
            zip(views, (fit_sparse_logistic, fit_logistic))
        ):
            train_mask = (assignments == view) | (assignments == BOTH_VIEWS)
            weights = fit(features[train_mask], labels[train_mask], penalty=0.1)
            margins = predict_margins(features[held_out], weights)
            scale_delta, shift = fit_logistic(
                margins[:, None], smoothed_labels, penalty=1.0, offset=margins
            )
            classifiers.append(
                np.append(
                    weights[:-1] * (1 + scale_delta),
                    weights[-1] * (1 + scale_delta) + shift,
                )
            )
        view_margins = np.column_stack(
            [
                predict_margins(features[held_out], weights)
                for features, weights in zip(views, classifiers)
            ]
        )
        correction = fit_logistic(
            view_margins, smoothed_labels, penalty=1.0, offset=view_margins.mean(axis=1)
        )
        return cls(columns, tuple(classifiers), correction + [0.5, 0.5, 0])

    def probabilities(self, content: SparseRows, metadata: np.ndarray) -> np.ndarray:
        """Return three probability columns: content view, metadata view and combined."""
        views = zip(
            (content.select(self.columns), metadata.astype(np.float64)),
            self.classifiers,
        )
        view_margins = np.column_stack(
            [predict_margins(features, weights) for features, weights in views]
        )
        return sigmoid(
            np.column_stack(
                [view_margins, predict_margins(view_margins, self.combination)]
            )
        ).round(6)


@dataclass(frozen=True)
class CoTrainedModel:
    """One `Head` per target, over a shared vocabulary of hashed `terms`."""

    targets: tuple[str, ...]
    metadata: tuple[str, ...]
    terms: np.ndarray
    heads: tuple[Head, ...]

    def probabilities(self) -> Column:
        """Return one array with each head's three probabilities, in target order. Requires no shuffle."""
        terms, heads = self.terms, self.heads

        @arrow_udf("array<double>")
        def predict(texts: pa.Array, tags: pa.Array) -> pa.Array:
            feature_batches = _extract_features(
                [pa.record_batch({"text": texts, "tags": tags})], terms
            )
            probs = np.vstack(
                [
                    np.hstack([head.probabilities(*views) for head in heads])
                    for _, *views in feature_batches
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                probs.ravel(), probs.shape[1]
            ).cast(pa.list_(pa.float64()))

        return predict("text", _hash_metadata(self.metadata))

    def scores(self) -> dict[str, Column]:
        """Return the combined probability of each target, keyed by `<target>_score`.

        Rows are scored independently, regardless of id. A null text is scored as an empty string, and a null in
        a metadata column is treated as a separate category.
        Texts are never truncated, other columns are ignored, and an empty input produces no rows.
        """
        probs = self.probabilities()
        return {
            f"{target}_score": probs[3 * index + BOTH_VIEWS]
            for index, target in enumerate(self.targets)
        }


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality", "toxic"),
    metadata: Sequence[str] = ("source", "lang"),
    max_labelled: int = 10_000,
    exchanges: int = 2,
    samples_per_round: int = 250,
    min_confidence: float = 0.95,
) -> CoTrainedModel:
    """Train a model to predict the binary `targets` columns of `labels`, joined to `docs` on `doc_id`.

    The initial fit uses the `max_labelled` labelled documents with the lowest hashes. In each of `exchanges` rounds,
    each view pseudo-labels up to `samples_per_round` documents per target and class for the other view, sampled by
    hash from the remaining documents with a calibrated probability of at least `min_confidence`. Null labels,
    conflicting labels and labels with no matching document are ignored. A target with no labels scores 0.5.

    Every fit considers all terms in its examples, and the content view uses every term that passes the G-test.
    """
    pages = docs.select(
        col("doc_id").cast("long"), "text", _hash_metadata(metadata).alias("tags")
    )
    fit = partial(_fit, targets=tuple(targets), metadata=tuple(metadata))
    with ExitStack() as stack:

        def stage(df: DataFrame, name: str) -> DataFrame:
            return stack.enter_context(staged(df, name))

        def build_examples(training_labels: DataFrame) -> DataFrame:
            label_set = collect_set(struct("target", "pupil", "label")).alias("lessons")
            doc_labels = stage(
                training_labels.groupBy("doc_id").agg(label_set).coalesce(1), "lessons"
            )
            return stage(
                select_sampled_documents(pages, doc_labels).join(
                    broadcast(doc_labels), "doc_id"
                ),
                "examples",
            )

        true_labels = _true_labels(labels, targets).join(pages, "doc_id", "left_semi")
        examples = build_examples(_sample_seed_examples(true_labels, max_labelled))
        model = fit(examples)
        for _ in range(exchanges):
            scored = docs.select(
                col("doc_id").cast("long"), model.probabilities().alias("chances")
            )
            unseen = scored.join(
                broadcast(examples.select("doc_id")), "doc_id", "left_anti"
            )
            pseudo_labels = _confident_pseudo_labels(unseen, min_confidence)
            with sample_per_group(
                pseudo_labels, ["target", "pupil", "label"], samples_per_round
            ) as sampled_labels:
                examples = examples.union(build_examples(sampled_labels))
            model = fit(examples)
        return model


def passes_quality_filter(scores: dict[str, Column]) -> Column:
    """Check the default targets: the quality score is at least 0.5 and the toxicity score is at most 0.5."""
    return (scores["quality_score"] >= 0.5) & (scores["toxic_score"] <= 0.5)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    buckets = (pmod(F.hash(lit(name), name), lit(TAG_BUCKETS)) for name in metadata)
    return array(*buckets).cast("array<int>")


def _true_labels(labels: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Return one row per labelled `doc_id`, with its `labels` in the order of `targets`."""
    values = [col(target).cast("boolean").cast("int") for target in targets]
    consistent_labels = array(
        *(when(F.min(value) == F.max(value), F.min(value)) for value in values)
    )
    doc_labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        consistent_labels.alias("labels")
    )
    return doc_labels.filter(size(array_compact("labels")) > 0)


def _sample_seed_examples(true_labels: DataFrame, sample_size: int) -> DataFrame:
    assignment = when(pmod(F.hash("doc_id"), lit(4)) == 0, CALIBRATION).otherwise(
        BOTH_VIEWS
    )
    sample = true_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
    return sample.select(
        "doc_id",
        assignment.alias("pupil"),
        posexplode("labels").alias("target", "label"),
    ).dropna()


def _confident_pseudo_labels(scored: DataFrame, min_confidence: float) -> DataFrame:
    """Convert each view's confident predictions into pseudo-labels for the other view."""
    index, prob = col("place"), col("chance")
    predictions = scored.select(
        "doc_id", posexplode_outer("chances").alias("place", "chance")
    ).dropna()
    return predictions.filter(
        (index % 3 != BOTH_VIEWS) & (greatest(prob, 1 - prob) >= min_confidence)
    ).select(
        "doc_id",
        floor(index / 3).cast("int").alias("target"),
        when(index % 3 == CONTENT, METADATA).otherwise(CONTENT).alias("pupil"),
        (prob > 0.5).cast("int").alias("label"),
    )


def _fit(
    examples: DataFrame, targets: tuple[str, ...], metadata: tuple[str, ...]
) -> CoTrainedModel:
    """Fit each target's head on its sampled examples, in a separate task.

    Only terms and weights are collected to the driver, at most one of each per target and hash bucket.
    """
    term_targets, selected_terms = (
        column.to_numpy()
        for column in _select_informative_terms(examples).toArrow().columns
    )
    terms = np.unique(selected_terms)
    columns_by_target = [
        np.flatnonzero(np.isin(terms, selected_terms[term_targets == target]))
        for target in range(len(targets))
    ]
    schema = (
        "doc_id long, target int, pupil int, label int, content binary, metadata binary"
    )
    featurized = examples.mapInArrow(
        partial(_featurize_examples, terms=terms, own_columns=columns_by_target), schema
    )

    def fit_target(target_examples: pa.Table) -> pa.Table:
        target = target_examples["target"][0].as_py()
        head = _fit_head(target_examples, columns_by_target[target])
        head_weights = [
            weights.tolist() for weights in (*head.classifiers, head.combination)
        ]
        return pa.table({"target": [target], "steps": [head_weights]})

    heads = [Head.undecided(columns) for columns in columns_by_target]
    fitted = featurized.groupBy("target").applyInArrow(
        fit_target, "target long, steps array<array<double>>"
    )
    for target, head_weights in fitted.collect():
        *classifiers, stacking_weights = map(np.array, head_weights)
        heads[target] = Head(
            columns_by_target[target], tuple(classifiers), stacking_weights
        )
    return CoTrainedModel(targets, metadata, terms, tuple(heads))


def _fit_head(examples: pa.Table, columns: np.ndarray) -> Head:
    """Fit one head, sorting the examples deterministically so that a retried task produces the same weights.

    The content view's examples sort first, so its fit can use them without a copy.
    """
    doc_ids, assignments, labels = (
        examples[name].to_numpy().astype(np.int64)
        for name in ("doc_id", "pupil", "label")
    )
    order = np.lexsort(
        (labels, assignments, doc_ids, ~np.isin(assignments, (CONTENT, BOTH_VIEWS)))
    )
    content, metadata = (
        [examples[name][row].as_buffer() for row in order]
        for name in ("content", "metadata")
    )
    counts = np.array([buffer.size // ENTRY_DTYPE.itemsize for buffer in content])
    entries = Ragged.from_counts(np.frombuffer(b"".join(content), ENTRY_DTYPE), counts)
    dense = np.frombuffer(b"".join(metadata), np.float32).reshape(
        -1, FeatureViews.METADATA_WIDTH
    )
    return Head.fit(
        columns,
        (SparseRows(entries, len(columns)), dense),
        labels[order],
        assignments[order],
    )


def _select_informative_terms(examples: DataFrame) -> DataFrame:
    """For each `target`, select all terms whose presence is associated with the label according to a G-test."""
    counts = examples.mapInArrow(
        _count_terms, "target int, term long, ones long, zeros long"
    )
    counts = counts.groupBy("target", "term").agg(
        F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros")
    )
    content_labels = examples.select(inline("lessons")).filter(
        col("pupil").isin(CONTENT, BOTH_VIEWS)
    )
    totals = content_labels.groupBy("target").agg(
        F.sum("label").alias("all_ones"), F.sum(1 - col("label")).alias("all_zeros")
    )
    n_positive, n_negative, total_positive, total_negative = map(
        col, ("ones", "zeros", "all_ones", "all_zeros")
    )

    def log_likelihood(*class_counts: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / sum(class_counts))).otherwise(0)
            for count in class_counts
        )

    split_log_likelihood = log_likelihood(n_positive, n_negative) + log_likelihood(
        total_positive - n_positive, total_negative - n_negative
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(total_positive, total_negative)
    )
    return (
        counts.join(broadcast(totals), "target")
        .filter(g_statistic >= _MIN_G_STATISTIC)
        .select("target", "term")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each term's document frequency per target and class in the content view's examples."""
    for batch in iter_text_slices(batches):
        pairs = np.sort(
            np.concatenate(
                [terms << 32 | rows for rows, terms in FeatureViews(batch).terms()]
            )
        )
        pairs = pairs[changes(pairs)]
        term_starts = np.flatnonzero(changes(pairs >> 32))
        terms, postings = pairs[term_starts] >> 32, Ragged(
            pairs & 0xFFFFFFFF, np.append(term_starts, len(pairs))
        )
        rows, (targets, assignments, labels) = explode_structs(batch["lessons"])
        for target in np.unique(targets):
            train_mask = (targets == target) & np.isin(
                assignments, (CONTENT, BOTH_VIEWS)
            )
            row_labels = np.full(batch.num_rows, -1)
            row_labels[rows[train_mask]] = labels[train_mask]
            n_positive, n_negative = (
                postings.totals(row_labels[postings.values] == label)
                for label in (1, 0)
            )
            yield pa.record_batch(
                {
                    "target": np.full(len(terms), target),
                    "term": terms,
                    "ones": n_positive,
                    "zeros": n_negative,
                }
            )


def _extract_features(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[tuple]:
    """Yield each slice of documents with its content and metadata features."""
    term_to_column = np.full(1 << TERM_BITS, -1, np.int32)
    term_to_column[terms] = np.arange(len(terms))
    for batch in iter_text_slices(batches):
        views = FeatureViews(batch)
        yield batch, views.content(term_to_column, len(terms)), views.metadata()


def _featurize_examples(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray, own_columns: list
) -> Iterator[pa.RecordBatch]:
    """Emit one row per training label, with both feature views of its document."""
    for batch, content, metadata in _extract_features(batches, terms):
        rows, (targets, assignments, labels) = explode_structs(batch["lessons"])
        entries_by_target = [content.select(columns).entries for columns in own_columns]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "target": targets,
                "pupil": assignments,
                "label": labels,
                "content": [
                    entries_by_target[target][row].tobytes()
                    for row, target in zip(rows, targets)
                ],
                "metadata": [metadata[row].tobytes() for row in rows],
            }
        )
