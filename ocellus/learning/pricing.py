"""List price prediction from product attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, exp, lit, log

from ocellus.learning.training import (
    HASHED_FEATURES,
    PRODUCT_ATTRIBUTES,
    build_categorical_features,
    build_feature_hasher,
    save_model,
)
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import Source, open_store
from ocellus.sources.literals import literal_rows
from ocellus.sources.scratch import materialize_with_metric
from ocellus.sources.warehouse import Warehouse

# L2 regularization strength, before dividing by the number of training examples.
PRIOR_PRECISION = 0.1


def list_price_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    hold_out_every: int = 5,
    features: int = HASHED_FEATURES,
) -> DataFrame:
    """Suggest a price for every product, using a model trained on products with a positive price.

    Attributes such as brand and category have multiplicative effects, so the model is linear in log price.
    Attribute values are hashed into a vector of size ``features``.
    Priced products whose ID is a multiple of ``hold_out_every`` are held out for evaluation.
    """
    is_priced = coalesce(col("price") > 0, lit(False))
    products_df = open_store(spark, source)["product"].withColumns(
        {
            **build_categorical_features(*PRODUCT_ATTRIBUTES),
            "held_out": is_priced & (col("product_id") % hold_out_every == 0),
        }
    )
    labelled_df = (
        products_df.filter(is_priced & ~col("held_out"))
        .groupBy(*PRODUCT_ATTRIBUTES)
        .agg(avg(log("price")).alias("label"), count("*").alias("weight"))
    )
    # A pseudo-observation with negligible weight lets the model fit (predicting 1) when no products are priced.
    prior_df = literal_rows(spark, "label double, weight double", [(0.0, 1e-6)])
    train_df, training_size = materialize_with_metric(
        union_by_name([labelled_df, prior_df]), F.sum("weight")
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=PRIOR_PRECISION / training_size,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )

    warehouse = Warehouse(spark, output)
    fitted_model = Pipeline(
        stages=[build_feature_hasher(PRODUCT_ATTRIBUTES, features), regression]
    ).fit(train_df)
    model = save_model(fitted_model, warehouse, "price_model")
    scored_df = model.transform(products_df).withColumn(
        "suggested_price", exp("prediction")
    )
    warehouse.publish(
        {
            "suggested_prices": scored_df.select(
                "product_id", "price", "held_out", "suggested_price"
            )
        }
    )

    suggestions_df = warehouse["suggested_prices"]
    absolute_error = F.abs(col("suggested_price") - col("price"))
    evaluation_df = suggestions_df.filter("held_out").agg(
        count("*").alias("examples"),
        avg(absolute_error).alias("mean_absolute_error"),
        avg(absolute_error / col("price")).alias("mean_relative_error"),
    )
    warehouse.publish({"price_evaluation": evaluation_df})
    return suggestions_df
