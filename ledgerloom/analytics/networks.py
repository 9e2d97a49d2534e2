"""Company relationships based on shared officers and similar names."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from ledgerloom.functions.text import is_blank, plain_name
from ledgerloom.operators.graph import connected_components, find_nearest_sources
from ledgerloom.operators.ranking import top_k
from ledgerloom.operators.register import (
    get_current_entries,
    has_status,
    get_keyed_entries,
)
from ledgerloom.operators.similarity import find_similar_pairs
from ledgerloom.operators.skew import skew_join
from ledgerloom.storage.scratch import materialize

# Officers of more companies than this are treated as nominees, who imply no relationship between them.
MAX_APPOINTMENTS = 20
INSOLVENT_STATUSES = ("liquidation", "administration")
NAME_SIMILARITY = Fraction(4, 5)


def build_officer_portfolios(register: DataFrame) -> DataFrame:
    """Return each non-nominee `officer` with a sorted array of the `companies` that have ever listed them."""
    appointments = get_keyed_entries(register).select(
        explode("officers").alias("officer"), "company_key"
    )
    appointments = appointments.filter(~is_blank(col("officer"))).distinct()
    # One appointment over the limit is enough to identify a nominee, so avoid shuffling the rest.
    capped_appointments = top_k(
        appointments,
        ["officer"],
        ["company_key"],
        MAX_APPOINTMENTS + 1,
        "appointment_no",
    )
    portfolios = capped_appointments.groupBy("officer").agg(
        sort_array(collect_list("company_key")).alias("companies")
    )
    return portfolios.filter(size("companies") <= MAX_APPOINTMENTS)


def shared_officer_pairs(register: DataFrame) -> DataFrame:
    """Return company pairs that share officers, with the shared names and the officer sets' Jaccard similarity."""
    portfolios = materialize(build_officer_portfolios(register), "portfolios")
    remaining_companies = F.slice("companies", col("index") + 2, MAX_APPOINTMENTS)
    pairs = (
        portfolios.select("*", posexplode("companies").alias("index", "company_a"))
        .select("officer", "company_a", explode(remaining_companies).alias("company_b"))
        .groupBy("company_a", "company_b")
        .agg(sort_array(collect_list("officer")).alias("shared_officers"))
    )
    officer_counts = (
        portfolios.select(explode("companies").alias("company"))
        .groupBy("company")
        .count()
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            officer_counts.toDF(f"company_{side}", f"officers_{side}"),
            [f"company_{side}"],
        )
    shared_count = size("shared_officers")
    jaccard = shared_count / (col("officers_a") + col("officers_b") - shared_count)
    return pairs.select(
        "company_a", "company_b", "shared_officers", jaccard.alias("overlap")
    )


def group_by_shared_officers(register: DataFrame) -> DataFrame:
    """Label each company with the minimum key and size of its connected component in the shared-officer graph."""
    # Linking each company to the officer's first company yields the same components as linking all pairs.
    edges = build_officer_portfolios(register).select(
        col("companies")[0].alias("a"),
        explode(F.slice("companies", 2, MAX_APPOINTMENTS)).alias("b"),
    )
    components = connected_components(materialize(edges, "officer-links"))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_key"), count("*").alias("group_size")
    )
    memberships = skew_join(components, groups, ["component"]).withColumnRenamed(
        "node", "company_key"
    )
    return (
        get_keyed_entries(register)
        .select("company_key")
        .distinct()
        .join(memberships, "company_key", "left")
        .select(
            "company_key",
            coalesce("group_key", "company_key").alias("group_key"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def compute_insolvency_distances(register: DataFrame) -> DataFrame:
    """Return each company's nearest insolvent company in the shared-officer graph, with the distance in hops."""
    remaining_companies = F.slice("companies", col("index") + 2, MAX_APPOINTMENTS)
    edges = (
        build_officer_portfolios(register)
        .select("companies", posexplode("companies").alias("index", "a"))
        .select("a", explode(remaining_companies).alias("b"))
    )
    insolvent = get_current_entries(register).filter(has_status(*INSOLVENT_STATUSES))
    distances = find_nearest_sources(
        materialize(edges, "officer-links"),
        insolvent.select(col("company_key").alias("node")),
    )
    return distances.select(
        col("node").alias("company_key"), "hops", col("source").alias("nearest_key")
    )


def find_similar_names(
    register: DataFrame, threshold: Fraction = NAME_SIMILARITY
) -> DataFrame:
    """Return all company pairs whose normalized current names have a trigram similarity of at least `threshold`."""
    names = get_current_entries(register).select(
        col("company_key").alias("id"),
        plain_name(col("entity_current_legal_name")).alias("text"),
    )
    return find_similar_pairs(names, threshold).toDF(
        "company_a", "company_b", "similarity"
    )


def find_duplicate_names(register: DataFrame) -> DataFrame:
    """Return companies with duplicate normalized names, along with each group's minimum key and size.

    The output has one row per company rather than per pair, so it stays small when many companies share a name.
    """
    names = get_current_entries(register).select(
        "company_key", plain_name(col("entity_current_legal_name")).alias("plain_name")
    )
    names = materialize(names, "plain-names")
    groups = (
        names.filter(col("plain_name") != "")
        .groupBy("plain_name")
        .agg(F.min("company_key").alias("group_key"), count("*").alias("group_size"))
    )
    duplicates = skew_join(names, groups.filter(col("group_size") > 1), ["plain_name"])
    return duplicates.select("company_key", "plain_name", "group_key", "group_size")
