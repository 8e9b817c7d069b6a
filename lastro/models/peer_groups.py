"""Cluster funds into peer groups by their latest portfolios, regardless of declared category."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit, sqrt, when

from lastro.models.profiles import build_profile_vectors
from lastro.operators.portfolio import get_latest_portfolios
from lastro.operators.skew import join_lookup, with_group_aggregates
from lastro.schemas import PORTFOLIO_KEY
from lastro.storage import materialize

_FUNDS_PER_PARTITION = 10_000
_MIN_PARTITIONS = 8


def cluster_funds(
    holdings: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each fund's latest ``weight`` per asset type, with its k-means ``cluster_no``."""
    values_by_type = holdings.groupBy(*PORTFOLIO_KEY, "tipo_ativo").agg(
        F.sum("valor_mercado").alias("valor_mercado")
    )
    weight = (col("valor_mercado") / col("total")).alias("weight")
    weights = materialize(
        get_latest_portfolios(values_by_type).select(
            *PORTFOLIO_KEY, "tipo_ativo", weight
        ),
        "weights",
    )
    vectors = materialize(build_profile_vectors(weights), "profiles")
    fund_count = vectors.count()
    if not fund_count:
        return weights.withColumn("cluster_no", lit(0))

    # K-means initialization samples each partition, so partitioning must depend only on the data.
    num_partitions = _MIN_PARTITIONS + fund_count // _FUNDS_PER_PARTITION
    repartitioned = vectors.repartition(num_partitions, "cnpj").sortWithinPartitions(
        "cnpj"
    )
    # Spark's block solver fails when there are fewer distinct vectors than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, predictionCol="cluster_no", tol=1e-3, solver="row"
    )
    model = kmeans.fit(repartitioned)
    return join_lookup(
        weights, model.transform(vectors).select("cnpj", "cluster_no"), ["cnpj"]
    )


def compute_cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's number of ``funds`` and its ``mean_weight`` per asset type held."""
    cluster_sizes = clustered.groupBy("cluster_no").agg(
        count_distinct("cnpj").alias("funds")
    )
    weight_sums = clustered.groupBy("cluster_no", "tipo_ativo").agg(
        F.sum("weight").alias("weight")
    )
    return join_lookup(weight_sums, cluster_sizes, ["cluster_no"]).select(
        "cluster_no",
        "funds",
        "tipo_ativo",
        (col("weight") / col("funds")).alias("mean_weight"),
    )


def compute_centroid_distances(clustered: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each fund's Euclidean distance to its cluster centroid, over all asset types."""
    mean = col("mean_weight")
    centroids = with_group_aggregates(
        profiles,
        ["cluster_no"],
        group_types=count("*"),
        group_square=F.sum(mean * mean),
    )
    held_sq_distance = F.sum((col("weight") - mean) ** 2)
    # Asset types that the fund does not hold contribute the rest of the centroid's squared norm.
    remainder = greatest(F.max("group_square") - F.sum(mean * mean), lit(0.0))
    unheld_sq_distance = when(count("*") < F.max("group_types"), remainder).otherwise(
        0.0
    )
    return (
        join_lookup(clustered, centroids, ["cluster_no", "tipo_ativo"])
        .groupBy(*PORTFOLIO_KEY, "cluster_no")
        .agg(sqrt(held_sq_distance + unheld_sq_distance).alias("distance"))
    )
