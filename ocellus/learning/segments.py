"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from ocellus.analytics.customers import compute_rfm_metrics
from ocellus.functions.periods import REPORTING_DATE, resolve_as_of
from ocellus.learning.training import save_model
from ocellus.session import run_concurrently
from ocellus.sources.exports import Source, open_store
from ocellus.sources.scratch import materialize, materialize_with_metric
from ocellus.sources.warehouse import Warehouse

RFM_COLUMNS = ("recency_days", "visits", "billed")


def customer_segments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: date | None = REPORTING_DATE,
    segments: int = 5,
    attempts: int = 3,
) -> DataFrame:
    """Assign each customer with purchases a ``segment``, using k-means on standardised log RFM metrics.

    K-means is sensitive to initialization, so it is fitted ``attempts`` times and the lowest-cost model is kept.
    The saved model includes the scaling stages, and ``segment_profiles`` summarizes each segment.
    """
    as_of = resolve_as_of(as_of)
    customers_df, customer_count = materialize_with_metric(
        compute_rfm_metrics(open_store(spark, source), as_of), count("*")
    )
    if not customer_count:
        return customers_df.withColumn("segment", lit(0))

    log_features_sql = ", ".join(
        f"log1p(greatest({metric}, 0)) AS log_{metric}" for metric in RFM_COLUMNS
    )
    scaling_model = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_features_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{metric}" for metric in RFM_COLUMNS], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    ).fit(customers_df)
    features_df = materialize(scaling_model.transform(customers_df).select("features"))
    estimators = [
        KMeans(k=segments, seed=seed, maxIter=50, tol=0.01) for seed in range(attempts)
    ]
    candidate_models = run_concurrently(
        spark, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(
        candidate_models, key=lambda candidate: candidate.summary.trainingCost
    )

    warehouse = Warehouse(spark, output)
    model = save_model(
        PipelineModel([*scaling_model.stages, best_model]), warehouse, "segment_model"
    )
    assignments_df = model.transform(customers_df).select(
        *customers_df.columns, col("prediction").alias("segment")
    )
    profiles_df = assignments_df.groupBy("segment").agg(
        count("*").alias("customers"),
        *[avg(metric).cast("double").alias(f"mean_{metric}") for metric in RFM_COLUMNS],
    )
    warehouse.publish(
        {"customer_segments": assignments_df, "segment_profiles": profiles_df}
    )
    return warehouse["customer_segments"]
