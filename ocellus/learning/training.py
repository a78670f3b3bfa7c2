"""Shared helpers for feature engineering, training, model persistence and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from ocellus.functions.amounts import safe_divide
from ocellus.functions.text import normalize_text
from ocellus.operators.ordered import materialize_with_block_index, running_totals
from ocellus.operators.relational import union_by_name
from ocellus.sources.literals import literal_rows
from ocellus.sources.warehouse import Warehouse

# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
HASHED_FEATURES = 2**14

PRODUCT_ATTRIBUTES = ("brand", "category", "material", "lenstype", "color")


def build_categorical_features(*columns: str) -> dict[str, Column]:
    """Normalize string columns into categorical features, treating missing values as a separate category."""
    return {column: coalesce(normalize_text(column), lit("")) for column in columns}


def build_feature_hasher(
    feature_columns: Sequence[str], num_features: int
) -> FeatureHasher:
    """Build a hasher that maps numeric and string columns to a ``features`` vector of size ``num_features``."""
    return FeatureHasher(
        inputCols=list(feature_columns), outputCol="features", numFeatures=num_features
    )


def fit_classifier(
    train_df: DataFrame,
    feature_columns: Sequence[str],
    reg_param: float,
    num_features: int,
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean ``label``, using ``weight`` as the sample weight."""
    # A featureless pseudo-observation of weight 0.5 per class lets the model fit when a class is absent.
    prior_df = literal_rows(
        train_df.sparkSession,
        "label boolean, weight double",
        [(False, 0.5), (True, 0.5)],
    )
    regression = LogisticRegression(
        weightCol="weight",
        probabilityCol="chances",
        regParam=reg_param,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    labelled_df = union_by_name([train_df, prior_df]).withColumn(
        "label", col("label").cast("double")
    )
    return Pipeline(
        stages=[build_feature_hasher(feature_columns, num_features), regression]
    ).fit(labelled_df)


def positive_class_probability() -> Column:
    """Return the positive-class probability for rows scored by a ``fit_classifier`` model."""
    return vector_to_array("chances")[1]


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> PipelineModel:
    """Publish a model under ``name`` and return the reloaded copy, so that scoring uses the persisted model."""
    relative_path = f"{name}/{uuid4().hex}"
    model.save(f"{warehouse.root}/{relative_path}")
    warehouse.publish({}, {name: relative_path})
    return load_model(warehouse, name)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model published under ``name``."""
    return PipelineModel.load(f"{warehouse.root}/{warehouse.notes[name]}")


def evaluate_classifier(
    scored_df: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Return one row with ``examples``, ``observed_rate``, ``predicted_rate`` and the exact ``area_under_roc``."""
    counts_by_score_df = scored_df.groupBy(probability_column).agg(
        count_if(label_column).cast("double").alias("true"),
        count_if(~col(label_column)).cast("double").alias("false"),
        F.sum(probability_column).alias("expected"),
    )
    ranked_df = running_totals(
        materialize_with_block_index(counts_by_score_df.orderBy(probability_column)),
        [],
        col("block"),
        [probability_column],
        {"false_so_far": col("false")},
    ).withColumn("outranked", col("false_so_far") - col("false") / 2)
    example_count = F.sum("true") + F.sum("false")
    return ranked_df.agg(
        example_count.cast("bigint").alias("examples"),
        safe_divide(F.sum("true"), example_count).alias("observed_rate"),
        safe_divide(F.sum("expected"), example_count).alias("predicted_rate"),
        safe_divide(
            F.sum(col("true") * col("outranked")), F.sum("true") * F.sum("false")
        ).alias("area_under_roc"),
    )
