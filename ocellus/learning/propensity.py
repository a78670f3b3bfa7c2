"""Propensity models for warranty claims and repeat purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    when,
)

from ocellus.analytics.warranties import is_claimed, get_started_warranties
from ocellus.learning.training import (
    HASHED_FEATURES,
    PRODUCT_ATTRIBUTES,
    build_categorical_features,
    positive_class_probability,
    evaluate_classifier,
    fit_classifier,
    save_model,
)
from ocellus.operators.joins import lookup_join
from ocellus.sources.exports import Source, open_store
from ocellus.sources.scratch import materialize, materialize_with_metric
from ocellus.sources.warehouse import Warehouse

# L2 regularization strength, before dividing by the number of training examples.
CLAIM_PRIOR_PRECISION = 10.0

HORIZON_MONTHS = 3


def warranty_claim_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = date(2024, 7, 1),
    features: int = HASHED_FEATURES,
) -> DataFrame:
    """Return the claim probability and actual outcome for each warranty first purchased on or after ``cut``.

    The model is trained on earlier warranties, using the warranty period and product attributes
    hashed into a vector of size ``features``.
    """
    store = open_store(spark, source)
    feature_columns = ["period", *PRODUCT_ATTRIBUTES]
    is_before_cutoff = col("buy_date") < cut
    warranties_df, training_size = materialize_with_metric(
        lookup_join(
            get_started_warranties(store).filter("status IS NOT NULL"),
            store["product"],
            "product_id",
        )
        .withColumns(build_categorical_features(*feature_columns))
        .select("warr_no", "buy_date", is_claimed().alias("claimed"), *feature_columns),
        count_if(is_before_cutoff),
    )
    grouped_examples = warranties_df.filter(is_before_cutoff).groupBy(
        *feature_columns, col("claimed").alias("label")
    )
    train_df = grouped_examples.agg(count("*").alias("weight"))

    warehouse = Warehouse(spark, output)
    fitted_model = fit_classifier(
        materialize(train_df),
        feature_columns,
        CLAIM_PRIOR_PRECISION / (training_size + 1),
        features,
    )
    scored_df = save_model(fitted_model, warehouse, "claim_model").transform(
        warranties_df.filter(~is_before_cutoff)
    )
    warehouse.publish(
        {
            "claim_scores": scored_df.select(
                "warr_no",
                "claimed",
                positive_class_probability().alias("claim_probability"),
            )
        }
    )
    claim_scores_df = warehouse["claim_scores"]
    warehouse.publish(
        {
            "claim_evaluation": evaluate_classifier(
                claim_scores_df, "claimed", "claim_probability"
            )
        }
    )
    return claim_scores_df


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = date(2024, 10, 1),
    months_back: Sequence[int] = (3, 12),
    features: int = HASHED_FEATURES,
) -> DataFrame:
    """Return each past buyer's repeat purchase probability and actual outcome for the three months from ``cut``.

    Training examples are snapshots of each buyer's full history, taken ``months_back`` months before the cutoff.
    The defaults go back one prediction horizon for recent behaviour and one year for seasonality. The inputs are
    hashed into a vector of size ``features``.
    """
    if min(months_back) < HORIZON_MONTHS:
        raise ValueError(
            f"Answers are known only for dates at least {HORIZON_MONTHS} months before the cut."
        )
    visits_df = materialize(
        open_store(spark, source)["buys_details"]
        .select("cust_person_id", "buy_date")
        .distinct()
    )
    train_df = _build_buyer_features(
        visits_df.filter(col("buy_date") < cut), cut, months_back
    )
    feature_columns = train_df.drop("cust_person_id", "recency_days", "label").columns

    warehouse = Warehouse(spark, output)
    fitted_model = fit_classifier(
        materialize(train_df.withColumn("weight", lit(1.0))),
        feature_columns,
        1e-4,
        features,
    )
    scored_df = save_model(fitted_model, warehouse, "repeat_model").transform(
        _build_buyer_features(visits_df, cut, [0])
    )
    output_columns = [
        "cust_person_id",
        "recency_days",
        col("label").alias("bought_again"),
        positive_class_probability().alias("probability"),
    ]
    warehouse.publish({"repeat_scores": scored_df.select(*output_columns)})
    repeat_scores_df = warehouse["repeat_scores"]
    warehouse.publish(
        {
            "repeat_evaluation": evaluate_classifier(
                repeat_scores_df, "bought_again", "probability"
            )
        }
    )
    return repeat_scores_df


def _build_buyer_features(
    visits_df: DataFrame, cut: date, months_back: Sequence[int]
) -> DataFrame:
    """Build buyer features from visits before each snapshot date, and ``label`` from the horizon starting on it."""
    snapshot_date = explode(
        array(*[add_months(lit(cut), -months) for months in months_back])
    )
    days_since_visit = datediff("seen_from", "buy_date")
    days_since_past_visit = when(days_since_visit > 0, days_since_visit)
    buyer_metrics_df = (
        visits_df.withColumn("seen_from", snapshot_date)
        .filter(col("buy_date") < add_months("seen_from", HORIZON_MONTHS))
        .groupBy("cust_person_id", "seen_from")
        .agg(
            F.min(days_since_past_visit).alias("recency_days"),
            F.max(days_since_past_visit).alias("tenure_days"),
            count(days_since_past_visit).alias("visits"),
            count_if(days_since_past_visit <= 90).alias("quarter_visits"),
            count_if(days_since_past_visit <= 365).alias("year_visits"),
            bool_or(days_since_visit <= 0).alias("label"),
        )
        .filter("visits > 0")
    )
    return buyer_metrics_df.selectExpr(
        "cust_person_id",
        "recency_days",
        "label",
        "log1p(recency_days) AS log_recency",
        "recency_days / 365 AS years_silent",
        "log1p(tenure_days) AS log_tenure",
        "log1p(visits) AS log_visits",
        "log1p(quarter_visits) AS log_quarter_visits",
        "log1p(year_visits) AS log_year_visits",
        "log1p(recency_days * visits / (tenure_days - recency_days + 90)) AS log_visits_missed",
    )
