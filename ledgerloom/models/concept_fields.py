"""Suggest a filing field for each concept that is not yet in the concept map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from ledgerloom.analytics.concept_upkeep import local_name
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.text import is_blank
from ledgerloom.operators.facts import (
    documents_are_small,
    resolve_concept_map,
    join_concept_map,
    filter_named_facts,
)
from ledgerloom.operators.ranking import keep_first, neighbours_by_slices
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize

# Weight of each feature group in a concept's score.
FEATURE_GROUP_WEIGHTS = {"name": 0.6, "value": 0.15, "neighbour": 0.25}
CONFIDENCE_THRESHOLD = 0.85

_CAMEL_CASE_WORD = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})|[0-9]+"


def suggest_fields(facts_df: DataFrame, concept_map_df: DataFrame) -> DataFrame:
    """Return each unmapped concept with the field of its most similar mapped concept.

    Concepts are compared by cosine similarity on three feature groups: name tokens, value formats,
    and adjacent concepts in documents. `score` is the weighted mean of the three, from 0 to 1.
    `confident` flags suggestions worth adding to the map; most concepts correspond to no field and
    score low. A concept that shares no features with any mapped concept gets no suggestion.
    """
    usage_df = materialize(_count_concept_usage(facts_df), "concept-usage")
    features_df = materialize(
        _l2_normalize(_count_features(usage_df)), "concept-traits"
    )
    mapping_df = resolve_concept_map(concept_map_df).select("concept", "field_name")
    unmapped_df = join_concept_map(features_df, mapping_df, "left_anti")
    mapped_df = join_concept_map(features_df, mapping_df).select(
        "trait",
        "field_name",
        col("concept").alias("similar_concept"),
        col("weight").alias("example_weight"),
    )
    # Each feature has at most one row per map entry, so this join is linear in the number of unmapped features.
    shared_features_df = join_concept_map(
        unmapped_df, materialize(mapped_df, "mapped-traits"), on="trait"
    )

    def cosine_similarity(group):
        product = when(
            col("evidence") == group, col("weight") * col("example_weight")
        ).otherwise(0.0)
        return least(F.sum(product), lit(1.0)).alias(f"{group}_similarity")

    score = sum(
        weight * col(f"{group}_similarity")
        for group, weight in FEATURE_GROUP_WEIGHTS.items()
    )
    scored_df = shared_features_df.groupBy(
        "concept", col("field_name").alias("suggested_field"), "similar_concept"
    )
    scored_df = scored_df.agg(
        *map(cosine_similarity, FEATURE_GROUP_WEIGHTS)
    ).withColumn("score", score)
    best_match_df = keep_first(
        scored_df,
        ["concept"],
        [bround("score", 9).desc(), "suggested_field", "similar_concept"],
    )

    fact_counts_df = (
        unmapped_df.filter(col("evidence") == "value")
        .groupBy("concept")
        .agg(F.sum("count").alias("fact_count"))
    )
    suggestions_df = fact_counts_df.join(best_match_df, "concept", "left").fillna(0.0)
    return suggestions_df.withColumn("confident", col("score") >= CONFIDENCE_THRESHOLD)


def _count_concept_usage(facts_df: DataFrame) -> DataFrame:
    """Count facts by `concept`, value format (`shape`) and the following concept (`next_concept`)."""
    text = col("fact_text")
    # Two length buckets per doubling: enough to distinguish share capital from assets, or a name from a note.
    length_bucket = ceil(2 * log2(length(text))).cast("int")
    value_format = (
        when(parse_date(text).isNotNull(), "date")
        .when(text.rlike(r"\p{L}{3}"), concat(lit("words "), length_bucket))
        .when(is_blank(text), "blank")
        .otherwise(concat(lit("figure "), length_bucket))
    )
    formats_df = filter_named_facts(facts_df).select(
        "doc_id", "fact_ord", "concept", value_format.alias("shape")
    )
    if documents_are_small(facts_df):
        sorted_facts = sort_array(collect_set(struct("fact_ord", "concept", "shape")))
        documents_df = formats_df.groupBy("doc_id").agg(sorted_facts.alias("facts"))
        sequenced_df = documents_df.select(
            "facts", posexplode_outer("facts").alias("index", "fact")
        )
        sequenced_df = sequenced_df.select(
            "fact.*", get("facts", col("index") + 1).concept.alias("following")
        )
    else:
        sequenced_df = neighbours_by_slices(
            formats_df.distinct(), ["doc_id"], ["fact_ord"], col("concept")
        )
    return sequenced_df.groupBy(
        "concept", "shape", col("following").alias("next_concept")
    ).count()


def _count_features(usage_df: DataFrame) -> DataFrame:
    """Return the occurrence `count` per `concept`, feature group (`evidence`) and feature (`trait`)."""
    values_df = usage_df.select(
        "concept", lit("value").alias("evidence"), col("shape").alias("trait"), "count"
    )
    adjacent_df = usage_df.filter(col("concept") != col("next_concept"))

    def build_feature(concept_col, relation, neighbour_col):
        feature = concat(lit(f"{relation} "), local_name(neighbour_col))
        return struct(
            col(concept_col).alias("concept"),
            lit("neighbour").alias("evidence"),
            feature.alias("trait"),
        )

    neighbour_features = array(
        build_feature("concept", "before", "next_concept"),
        build_feature("next_concept", "after", "concept"),
    )
    neighbours_df = adjacent_df.select(inline(neighbour_features), "count")

    words = regexp_extract_all(local_name("concept"), lit(_CAMEL_CASE_WORD), 0)
    # Bigrams capture word order, which distinguishes `NetAssets` from `NetCurrentAssets`.
    bigrams = transform(
        "words",
        lambda word, index: concat_ws(" ", get("words", index - 1), lit(">"), word),
    )
    tokenized_df = usage_df.select("concept").distinct().withColumn("words", words)
    names_df = tokenized_df.withColumn(
        "phrase", explode(concat("words", bigrams))
    ).select(
        "concept",
        lit("name").alias("evidence"),
        concat(lit("named "), lower("phrase")).alias("trait"),
        lit(1).alias("count"),
    )
    features_df = values_df.unionByName(neighbours_df).unionByName(names_df)
    return features_df.groupBy("concept", "evidence", "trait").agg(
        F.sum("count").alias("count")
    )


def _l2_normalize(counts_df: DataFrame) -> DataFrame:
    """Add a `weight` column with unit L2 norm per concept and feature group."""
    totals_df = counts_df.groupBy("concept", "evidence").agg(
        F.sum("count").alias("total")
    )
    # Square-root scaling keeps one very frequent feature from dominating the others.
    weight = sqrt(col("count") / col("total"))
    return (
        skew_join(counts_df, totals_df, ["concept", "evidence"])
        .withColumn("weight", weight)
        .drop("total")
    )
