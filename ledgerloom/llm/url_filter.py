"""Filter URLs with explicit rules, falling back to a classifier trained on labelled URLs.

The classifier is a logistic regression on hashed character n-grams of host and path. Features, gradients
and scores are all Spark expressions, and classifying a table requires no shuffle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.llm.columns import let
from ledgerloom.storage.scratch import staged

NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 14
REPORTED_THRESHOLDS = (0.1, 0.3, 0.5, 0.7, 0.9)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_EXAMPLES_PER_TASK = 20_000
# Each iteration is a Spark job, so training runs only a few. Momentum speeds up convergence within that budget.
_STEP_SIZE, _MOMENTUM = 1.0, 0.7


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks a host and its subdomains, for the paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram, followed by the bias."""

    weights: tuple[float, ...]

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these feature indices should be blocked."""
        # A single string that Spark constant-folds into an array is much cheaper to send than thousands of literals.
        weight_array = split(
            lit(",".join(f"{weight:.6g}" for weight in self.weights)), ","
        ).cast("array<double>")

        def compute_margin(indices):
            total = let(
                weight_array,
                lambda weights: aggregate(
                    indices, lit(0.0), lambda acc, index: acc + weights[index]
                ),
            )
            return total * _normalized_feature_value(indices)

        return 1 / (
            1 + exp(-let(features, compute_margin) - self.weights[NUM_FEATURES])
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and `/`, `?` or `#`; empty if there is no `://`."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`; empty if there is no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 200_000,
    iterations: int = 20,
    l2_penalty: float = 1e-5,
) -> UrlModel:
    """Fit the classifier on `url` and `blocked` using full-batch AdaGrad with momentum and L2 regularization.

    Training uses the `max_examples` distinct rows with the smallest URL hashes; rows with nulls are dropped.
    With no training examples every URL scores 0.5, which the default threshold allows.
    """
    url = col("url")
    sample = labelled_urls.select("url", "blocked").dropna().distinct()
    sample = sample.orderBy(xxhash64(url), "blocked").limit(max_examples)
    featurized = sample.select(
        _extract_features(extract_host(url), extract_path(url)).alias("features"),
        col("blocked").cast("double"),
    )
    weights, velocity, squared_grad_sums = (
        [initial] * (NUM_FEATURES + 1) for initial in (0.0, 0.0, 1e-6)
    )
    with staged(featurized, "url-examples") as examples:
        num_examples = examples.count()
        for _ in range(iterations if num_examples else 0):
            gradients = _gradient(
                examples.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK)),
                UrlModel(tuple(weights)),
            )
            for feature, grad_sum in gradients.collect():
                grad = grad_sum / num_examples + (
                    l2_penalty * weights[feature] if feature < NUM_FEATURES else 0.0
                )
                squared_grad_sums[feature] += grad * grad
                velocity[feature] = _MOMENTUM * velocity[
                    feature
                ] + _STEP_SIZE * grad / math.sqrt(squared_grad_sums[feature])
                weights[feature] -= velocity[feature]
    return UrlModel(tuple(weights))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the model's `block_score` and the `verdict` to `pages`.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, a score above `threshold` blocks the URL. A null URL, or one without `://`, has an empty host and path
    and falls back to the model. Rows are classified independently, so duplicates and null ids are preserved.
    URLs are never truncated, other columns pass through, and empty input returns no rows.
    """
    host, path = col("host"), col("path")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
        reverse=True,
    )

    def get_first_match(values, default):
        return coalesce(
            *(
                when(rule.fits(host, path), value)
                for rule, value in zip(ranked_rules, values)
            ),
            default,
        )

    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    return (
        pages.withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .withColumn(
            "rule",
            get_first_match(
                [rule.name for rule in ranked_rules], lit(None).cast("string")
            ),
        )
        .withColumn("block_score", model.probability(_extract_features(host, path)))
        .withColumn(
            "verdict",
            get_first_match([rule.verdict for rule in ranked_rules], model_verdict),
        )
    )


def evaluate_on_holdout(
    labelled_urls: DataFrame, site: Column | None = None, folds: int = 4
) -> DataFrame:
    """Train a classifier on `labelled_urls` and evaluate it on held-out sites.

    One in `folds` sites (hosts by default) is held out from training with all its URLs. Returns one row for each of
    the `REPORTED_THRESHOLDS`, with the number of held-out `urls` and the `precision` and `recall` of blocking above
    that threshold. Precision is null with no predicted positives, and recall with no actual positives. Rows with
    nulls are dropped and the rest are deduplicated. An empty holdout set returns no rows.
    """
    url = col("url")
    blocked = col("blocked").cast("boolean")
    is_held_out = (
        pmod(xxhash64(extract_host(url) if site is None else site), lit(folds)) == 0
    )
    model = train_url_model(labelled_urls.filter(~is_held_out))
    scored = classify_urls(
        labelled_urls.filter(is_held_out).select(url, blocked).dropna().distinct(),
        [],
        model,
    )
    predicted_blocked = col("block_score") > col("threshold")
    true_positives = count_if(predicted_blocked & blocked)
    return (
        scored.withColumn("threshold", explode(lit(list(REPORTED_THRESHOLDS))))
        .groupBy("threshold")
        .agg(
            count("*").alias("urls"),
            try_divide(true_positives, count_if(predicted_blocked)).alias("precision"),
            try_divide(true_positives, count_if(blocked)).alias("recall"),
        )
    )


def _extract_features(host: Column, path: Column) -> Column:
    """Return a URL's distinct feature indices. Host and path are hashed separately, with digits normalized to 0."""

    def hash_ngrams(part, text, size):
        ngrams = regexp_extract_all(
            regexp_replace(text, "[1-9]", "0"), lit(f"(?s)(?=(.{{{size}}}))"), 1
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(part), ngram), lit(NUM_FEATURES))
        )

    parts = {"host": concat(lit("."), host, lit(".")), "path": path}
    return array_distinct(
        concat(
            *(
                hash_ngrams(*part, size)
                for part in parts.items()
                for size in NGRAM_SIZES
            )
        )
    )


def _normalized_feature_value(features: Column) -> Column:
    """Return the value of each active feature after L2-normalizing the URL's feature vector."""
    return 1 / sqrt(greatest(F.size(features), lit(1)))


def _gradient(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Compute the gradient of the summed log loss, with at most one row per weight."""
    features = col("features")
    errors = examples.select(
        features, (model.probability(features) - col("blocked")).alias("error")
    )
    terms = errors.select(
        "error",
        _normalized_feature_value(features).alias("value"),
        explode(array_append(features, NUM_FEATURES)),
    )
    grad = col("error") * when(col("col") == NUM_FEATURES, 1.0).otherwise(col("value"))
    return terms.groupBy("col").agg(F.sum(grad))
