"""Clustering and classification of numeric columns with Spark MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.scratch import materialize

# Measured in standard deviations. Smaller centroid movements are only floating-point error.
_CONVERGENCE_TOLERANCE = 1e-9


def _assemble_vector(columns: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*columns))


def assign_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int,
    output_col: str,
    num_runs: int = 6,
) -> DataFrame:
    """Run k-means on standardized features and add the zero-based cluster ID as ``output_col``.

    Features must be non-null, and constant features have no effect. K-means can converge to a poor
    local optimum, so ``num_runs`` models are fitted in parallel with different seeds. The model
    with the fewest empty clusters is selected, with ties broken by the lowest training cost.
    """
    df = materialize(df)
    stddev_exprs = (F.when(F.min(x) < F.max(x), F.stddev_pop(x)) for x in feature_cols)
    means, stddevs = df.agg(
        F.array(*map(F.avg, feature_cols)), F.array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return df.withColumn(output_col, F.lit(0))
    standardized = [
        (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(feature_cols, means, stddevs)
    ]
    features_df = df.withColumn("_point", _assemble_vector(standardized))

    def fit(seed: int) -> KMeansModel:
        # Each iteration lowers the cost, so the centroids converge without an iteration limit.
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=2**31 - 1, tol=_CONVERGENCE_TOLERANCE
        )
        return (
            estimator.setFeaturesCol("_point")
            .setPredictionCol(output_col)
            .fit(features_df)
        )

    def get_selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(pool.map(fit, range(num_runs)), key=get_selection_key)
    return best_model.transform(features_df).drop("_point")


def predict_probability(
    train_df: DataFrame,
    inference_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
    reg_param: float = 0.05,
) -> DataFrame:
    """Add ``output_col`` to ``inference_df``: the probability that boolean ``label_col`` is true.

    Fits an L2-regularized logistic regression on ``train_df``. Features must be non-null. Unless
    both classes are present, falls back to the Laplace-smoothed base rate (0.5 with no rows).
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return inference_df.withColumn(
            output_col, F.lit((num_positives + 1) / (num_rows + 2))
        )
    model = LogisticRegression(regParam=reg_param, tol=1e-4).fit(
        train_df.select(
            _assemble_vector(feature_cols).alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
    )
    scored_df = model.transform(
        inference_df.withColumn("features", _assemble_vector(feature_cols))
    )
    return scored_df.select(
        *inference_df.columns,
        vector_to_array(F.col("probability"))[1].alias(output_col),
    )
