"""Cluster companies into peer groups by asset composition."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, least, lit

from ledgerloom.operators.filings import get_latest_filings
from ledgerloom.storage.scratch import materialize

ASSET_SHARES = {
    "fixed_share": "tangible_fixed_assets",
    "debtors_share": "debtors",
    "cash_share": "cash_bank_in_hand",
}
NUM_PEER_GROUPS = 4

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
_SEEDS = (1, 2)


def cluster_companies(
    filings_df: DataFrame, summary_dir: str, num_clusters: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Assign each company a `cluster_no` using k-means on the shares of its latest fixed assets, debtors and cash.

    Companies with a missing or negative component, or with no assets, are excluded. Each cluster's mean
    shares and company count are written as Parquet to `summary_dir`.
    """
    asset_cols = [col(name) for name in ASSET_SHARES.values()]
    total = sum(asset_cols[1:], asset_cols[0])
    valid_df = get_latest_filings(filings_df).filter(
        (least(*asset_cols) >= 0) & (total > 0) & (total < float("inf"))
    )
    shares_df = valid_df.select(
        "company_key",
        *((asset / total).alias(name) for name, asset in zip(ASSET_SHARES, asset_cols))
    )
    features_df = materialize(shares_df, "asset-shares").withColumn(
        "features", array_to_vector(array(*ASSET_SHARES))
    )
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("cluster_no", lit(0))
    else:
        kmeans = KMeans(
            k=num_clusters, predictionCol="cluster_no", maxIter=50, tol=1e-3
        )
        models = [kmeans.setSeed(seed).fit(features_df) for seed in _SEEDS]
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    means = [avg(name).alias(name) for name in ASSET_SHARES]
    clustered_df.groupBy("cluster_no").agg(
        *means, count("*").alias("company_count")
    ).write.parquet(summary_dir)
    return clustered_df.select(*shares_df.columns, "cluster_no")
