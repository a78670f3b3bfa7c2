"""Product recommendations based on each buyer's brand affinity.

A buyer is modelled as first choosing a brand and then one of its products by popularity. Brand choice
is a Dirichlet-multinomial that blends purchase history with overall popularity. Its concentration
parameter (``openness`` to new brands) is estimated from brand loyalty. Under this model a buyer's best
products rank highest in popularity either within a brand they have purchased or across the catalogue,
so the exact top N can be found without scoring every buyer-product pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
)

from ocellus.functions.amounts import safe_divide
from ocellus.learning.training import build_categorical_features
from ocellus.operators.joins import flag_matches, lookup_join, get_shuffle_partitions
from ocellus.operators.ordered import with_position
from ocellus.operators.relational import union_by_name, top_per_group
from ocellus.sources.exports import Source, open_store
from ocellus.sources.scratch import materialize, materialize_all
from ocellus.sources.warehouse import Warehouse

_BUYER_COLUMN = "cust_person_id"
_BUYER_PRODUCT_KEY = [_BUYER_COLUMN, "product_id"]
_RANKS_PER_BLOCK = 10_000


def product_recommendations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cut: date = date(2024, 10, 1),
    top_n: int = 10,
    openness_range: tuple[float, float] = (0.1, 1000.0),
) -> DataFrame:
    """Recommend each buyer's ``top_n`` most likely purchases, excluding products they bought before ``cut``.

    ``recommendation_evaluation`` reports the hit rate (the share of buyers who later bought a recommended
    product) for the model and a popularity baseline. The estimated openness to new brands is clamped to
    ``openness_range``, since short histories give unreliable estimates.
    """
    store = open_store(spark, source)
    products_df = (
        store["product"]
        .withColumns(build_categorical_features("brand"))
        .select("product_id", "brand")
    )
    first_purchases_df = (
        store["buys_details"]
        .filter("quantity > 0")
        .groupBy(*_BUYER_PRODUCT_KEY)
        .agg(F.min("buy_date").alias("first_bought"))
    )
    purchases_df = materialize(
        lookup_join(first_purchases_df, products_df, "product_id")
    )
    history_df = purchases_df.filter(col("first_bought") < cut).drop("first_bought")

    warehouse = Warehouse(spark, output)
    warehouse.publish(_fit(history_df, openness_range))
    popularity_df = warehouse["product_popularity"]
    brand_affinity_df = warehouse["brand_tastes"]
    buyers_df = brand_affinity_df.groupBy(_BUYER_COLUMN).agg(
        F.sum("owned").alias("owned")
    )

    overall_rank_ranges_df = buyers_df.withColumns({"first": lit(1), "last": lit(None)})
    popular_candidates_df = materialize(
        _get_top_unowned_products(
            overall_rank_ranges_df, popularity_df, "overall_place", history_df, top_n
        ).select(*_BUYER_PRODUCT_KEY, "brand", "pull")
    )
    new_brand_candidates_df = popular_candidates_df.join(
        brand_affinity_df, [_BUYER_COLUMN, "brand"], "left_anti"
    ).withColumn("score", col("pull"))

    brand_rank_ranges_df = popularity_df.groupBy("brand").agg(
        F.min("brand_place").alias("first"), F.max("brand_place").alias("last")
    )
    known_brand_candidates_df = _get_top_unowned_products(
        lookup_join(brand_affinity_df, brand_rank_ranges_df, "brand"),
        popularity_df,
        "brand_place",
        history_df,
        top_n,
    ).withColumn("score", col("owned") * col("brand_share") + col("pull"))
    score_order = [desc("score"), "product_id"]
    recommendations_df = top_per_group(
        union_by_name([known_brand_candidates_df, new_brand_candidates_df]),
        [_BUYER_COLUMN],
        score_order,
        top_n,
        "list_position",
    )
    warehouse.publish(
        {
            "recommendations": recommendations_df.select(
                _BUYER_COLUMN, "list_position", "product_id", "score"
            )
        }
    )

    holdout_df = purchases_df.filter(col("first_bought") >= cut).select(
        *_BUYER_PRODUCT_KEY
    )
    ground_truth_df = lookup_join(
        lookup_join(holdout_df, buyers_df, _BUYER_COLUMN, "left_semi"),
        popularity_df,
        "product_id",
        "left_semi",
    )
    baseline_df = top_per_group(
        popular_candidates_df, [_BUYER_COLUMN], [desc("pull"), "product_id"], top_n
    )
    recommendations_by_method = {
        "model": warehouse["recommendations"],
        "popularity": baseline_df,
    }
    warehouse.publish(
        {
            "recommendation_evaluation": _compute_hit_rates(
                ground_truth_df, recommendations_by_method
            )
        }
    )
    return warehouse["recommendations"]


def _fit(
    history_df: DataFrame, openness_range: tuple[float, float]
) -> dict[str, DataFrame]:
    """Compute the model tables: product counts per buyer and brand, and product popularity ranks and scores."""
    brand_affinity_df, product_counts_df = materialize_all(
        history_df.groupBy(_BUYER_COLUMN, "brand").agg(count("*").alias("owned")),
        history_df.groupBy("product_id", "brand").agg(count("*").alias("buyers")),
    )
    brand_counts_df = product_counts_df.groupBy("brand").agg(
        F.sum("buyers").alias("brand_buyers")
    )
    popularity_order = [desc("buyers"), "product_id"]
    overall_ranks_df = with_position(
        product_counts_df.orderBy(*popularity_order), "overall_place"
    )
    ranked_df = with_position(
        overall_ranks_df.orderBy("brand", *popularity_order), "brand_place"
    )
    popularity_df = lookup_join(ranked_df, brand_counts_df, "brand").withColumns(
        {
            "brand_share": safe_divide("buyers", "brand_buyers"),
            "pull": safe_divide(
                "buyers", product_counts_df.agg(F.sum("buyers")).scalar()
            )
            * _estimate_popularity_weight(
                brand_affinity_df, brand_counts_df, *openness_range
            ),
        }
    )
    return {"brand_tastes": brand_affinity_df, "product_popularity": popularity_df}


def _estimate_popularity_weight(
    brand_affinity_df: DataFrame,
    brand_counts_df: DataFrame,
    min_weight: float,
    max_weight: float,
) -> float:
    """Estimate the weight of overall popularity relative to one owned product, using the method of moments."""
    owned_count = col("owned").cast("double")
    brand_buyers = col("brand_buyers").cast("double")
    same_brand_rate = safe_divide(
        F.sum(owned_count * (owned_count - 1)),
        F.sum(owned_count) * (F.sum(owned_count) - 1),
    )
    # Probability that two purchases share a brand: for the same buyer (observed) and across all buyers (expected).
    observed_rate = (
        brand_affinity_df.groupBy(_BUYER_COLUMN)
        .agg(same_brand_rate.alias("alike"))
        .agg(avg("alike"))
        .first()[0]
    )
    expected_rate = brand_counts_df.agg(
        safe_divide(F.sum(brand_buyers**2), F.sum(brand_buyers) ** 2)
    ).first()[0]
    if observed_rate is None or observed_rate <= expected_rate:
        return max_weight
    return min(
        max((1 - observed_rate) / (observed_rate - expected_rate), min_weight),
        max_weight,
    )


def _get_top_unowned_products(
    rank_ranges_df: DataFrame,
    popularity_df: DataFrame,
    rank_column: str,
    history_df: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return at least the first ``top_n`` unowned products for each buyer and rank range (``first`` to ``last``).

    These always fall within the first ``owned + top_n`` ranks, however the owned products are ranked. Ranks
    are split into fixed-size blocks to avoid skew, spreading a buyer with many purchases across multiple tasks.
    """
    block_id = floor(col(rank_column) / _RANKS_PER_BLOCK).alias("run")
    owned_ranks_df = (
        lookup_join(history_df, popularity_df, "product_id")
        .groupBy(_BUYER_COLUMN, block_id)
        .agg(collect_list(rank_column).alias("taken"))
    )

    max_rank = least("last", col("first") + col("owned") + top_n - 1)
    block_ids = sequence(
        floor(col("first") / _RANKS_PER_BLOCK), floor(max_rank / _RANKS_PER_BLOCK)
    )
    block_start = col("run") * _RANKS_PER_BLOCK
    block_ranks = sequence(
        greatest("first", block_start),
        least(max_rank, block_start + _RANKS_PER_BLOCK - 1),
    )
    unowned_ranks = F.slice(
        array_except(block_ranks, coalesce("taken", array())), 1, top_n
    )
    candidates_df = (
        rank_ranges_df.withColumn("run", explode(block_ids))
        .repartition(get_shuffle_partitions(rank_ranges_df), _BUYER_COLUMN, "run")
        .join(owned_ranks_df, [_BUYER_COLUMN, "run"], "left")
        .select(_BUYER_COLUMN, "owned", explode(unowned_ranks).alias(rank_column))
    )
    return lookup_join(candidates_df, popularity_df, rank_column)


def _compute_hit_rates(
    ground_truth_df: DataFrame, recommendations_by_method: dict[str, DataFrame]
) -> DataFrame:
    """Return one row with the number of buyers in the ground truth and each method's hit rate."""
    for method, recommendations_df in recommendations_by_method.items():
        ground_truth_df = flag_matches(
            ground_truth_df, recommendations_df.select(*_BUYER_PRODUCT_KEY), method
        )
    buyer_hits_df = ground_truth_df.groupBy(_BUYER_COLUMN).agg(
        *[
            bool_or(method).cast("int").alias(method)
            for method in recommendations_by_method
        ]
    )
    hit_rates = [
        avg(method).alias(f"{method}_hit_rate") for method in recommendations_by_method
    ]
    return buyer_hits_df.agg(count("*").alias("testable_buyers"), *hit_rates)
