"""Cluster stores by the sizes they sell, so that each cluster can have its own fallback size plan."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfgap.functions.columns import alias_columns
from shelfgap.operators.joins import lookup
from shelfgap.scratch import materialize

LETTER_SIZES = ("XS", "S", "M", "L", "XL", "XXL")


def compute_size_shares(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each store's `units` sold in letter sizes and each size's share of them, smallest size first."""
    sizes = (
        products.where(col("sz").isin(*LETTER_SIZES))
        .select("article_number", "sz")
        .distinct()
    )
    sales_with_size = lookup(
        sales.where("sale_qty > 0 AND store_code IS NOT NULL"),
        sizes,
        "article_number",
        "inner",
    )
    share_exprs = ", ".join(
        f"sum(if(sz = '{size}', sale_qty, 0)) / sum(sale_qty)" for size in LETTER_SIZES
    )
    return sales_with_size.groupBy("store_code").agg(
        *alias_columns(units="sum(sale_qty)", shares=f"array({share_exprs})")
    )


def cluster_stores(
    shares: DataFrame, num_clusters: int = 4, seed: int = 7
) -> DataFrame:
    """Add the k-means `cluster_id`, its centroid and the squared distance to it to `compute_size_shares` output."""
    stores = materialize(shares)
    if stores.select("shares").distinct().count() < 2:
        clustered = stores.withColumn("cluster_id", lit(0))
    else:
        features = stores.withColumn("features", array_to_vector(col("shares")))
        kmeans = KMeans(
            predictionCol="cluster_id", k=num_clusters, seed=seed, maxIter=50
        )
        clustered = kmeans.fit(features).transform(features).drop("features")
    mean_exprs = ", ".join(
        f"avg(shares[{index}])" for index in range(len(LETTER_SIZES))
    )
    centroids = clustered.groupBy("cluster_id").agg(
        *alias_columns(centre=f"array({mean_exprs})")
    )
    return clustered.join(centroids, "cluster_id").select(
        *clustered.columns,
        "centre",
        *alias_columns(
            sq_distance="aggregate(zip_with(shares, centre, (s, c) -> s - c), 0D, (sum, d) -> sum + d * d)"
        ),
    )
