"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.analytics.customers import compute_rfm_values
from tillworks.scratch import materialize
from tillworks.shop import Shop

MEASURES = ("recency_days", "order_count", "revenue")
# Revenue is clipped to this value for clustering only, which also makes NaN and infinity finite.
MAX_MEASURE_VALUE = 1e18
MAX_ITERATIONS = 50
# K-means converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def segment_customers(
    shop: Shop, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster buyers with k-means on their log-transformed, standardized RFM values.

    Segments are numbered from 0 in ascending order of centroid revenue, so that segment ids keep
    their meaning across runs.
    """
    buyers = materialize(compute_rfm_values(shop, as_of))
    log_cols = [F.log1p(F.least(name, F.lit(MAX_MEASURE_VALUE))) for name in MEASURES]
    stats = buyers.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    if not any(has_variance for _, _, has_variance in stats):
        return buyers.withColumn("segment", F.lit(0))

    scaled_cols = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_cols, stats)
    ]
    features_df = buyers.withColumn("features", array_to_vector(F.array(*scaled_cols)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    ).fit(features_df)

    centroids = model.clusterCenters()
    by_revenue = sorted(
        range(len(centroids)), key=lambda c: centroids[c][MEASURES.index("revenue")]
    )
    segment_ids = F.lit(
        [by_revenue.index(cluster) for cluster in range(len(centroids))]
    )
    return model.transform(features_df).select(
        *buyers.columns, segment_ids[F.col("prediction")].alias("segment")
    )
