"""Product and brand affinity analysis. Only sales (rows with a positive quantity) are included."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, lit

from ocellus.functions.amounts import safe_divide
from ocellus.operators.itemsets import frequent_itemsets
from ocellus.operators.joins import lookup_join
from ocellus.operators.overlap import overlapping_pairs, similar_pairs
from ocellus.operators.pagerank import pagerank
from ocellus.sources.exports import Source, Tables, open_store
from ocellus.sources.scratch import materialize

VISIT_KEY = ["cust_person_id", "buy_date"]


def _get_sales(store: Tables) -> DataFrame:
    return store["buys_details"].filter("quantity > 0")


def products_bought_together(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift.

    A basket is the set of products one customer bought on one day.
    """
    sales = _get_sales(open_store(spark, source))
    basket_items = materialize(
        sales.select(*VISIT_KEY, col("product_id").alias("item")).distinct()
    )
    total_baskets = basket_items.agg(count_distinct(*VISIT_KEY).cast("double")).scalar()
    min_count = lit(min_baskets)
    return overlapping_pairs(
        basket_items,
        VISIT_KEY,
        lambda size: min_count,
        lambda size_a, size_b: min_count,
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("baskets"),
        safe_divide("shared", "size_a").alias("confidence_a_to_b"),
        safe_divide("shared", "size_b").alias("confidence_b_to_a"),
        safe_divide(
            col("shared") * total_baskets, col("size_a").cast("double") * col("size_b")
        ).alias("lift"),
    )


def similar_products_by_buyers(
    spark: SparkSession,
    source: Source,
    min_similarity: float = 0.2,
    sketch_size: int = 64,
) -> DataFrame:
    """Find substitutes: product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    The reported similarity (buyers of both divided by buyers of either) is exact. Candidates for products
    with more than ``sketch_size`` buyers come from sketches, which miss under 1% of their pairs.
    """
    sales = _get_sales(open_store(spark, source))
    product_buyers = materialize(
        sales.select("cust_person_id", col("product_id").alias("item")).distinct()
    )
    return similar_pairs(
        product_buyers, ["cust_person_id"], min_similarity, sketch_size
    ).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("shared_buyers"),
        safe_divide("shared", col("size_a") + col("size_b") - col("shared")).alias(
            "similarity"
        ),
    )


def frequent_brand_sets(
    spark: SparkSession, source: Source, min_support: float = 0.01, min_buyers: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more brands bought by the same customers, for joint promotions.

    An itemset must meet both ``min_support`` (a fraction of all buyers of any brand) and ``min_buyers``.
    """
    store = open_store(spark, source)
    branded_sales = lookup_join(
        _get_sales(store),
        store["product"].filter(col("brand").isNotNull()),
        "product_id",
    )
    buyer_brands = materialize(
        branded_sales.selectExpr("cust_person_id AS basket", "brand AS item").distinct()
    )
    total_buyers = buyer_brands.select("basket").distinct().count()
    min_count = max(ceil(Fraction(str(min_support)) * total_buyers), min_buyers)
    return frequent_itemsets(buyer_brands, min_count).select(
        col("items").alias("brands"),
        F.size("items").alias("set_size"),
        col("count").alias("buyers"),
        safe_divide("count", lit(total_buyers)).alias("support"),
    )


def product_purchase_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute product PageRank, with edges from each product in a visit to those in the buyer's next visit.

    A high score indicates a product that customers tend to buy next.
    """
    sales = _get_sales(open_store(spark, source))
    visit_items = materialize(
        sales.select(*VISIT_KEY, col("product_id").alias("node")).distinct()
    )
    customer_window = Window.partitionBy("cust_person_id").orderBy("buy_date")
    transitions = (
        visit_items.groupBy(*VISIT_KEY)
        .agg(count("*").alias("source_count"))
        .withColumn("next_date", lead("buy_date").over(customer_window))
        .withColumn("target_count", lead("source_count").over(customer_window))
        .filter(col("next_date").isNotNull())
    )
    source_nodes = materialize(
        lookup_join(visit_items, transitions, VISIT_KEY)
        .drop("buy_date")
        .withColumnRenamed("next_date", "buy_date")
    )
    return pagerank(source_nodes, visit_items, VISIT_KEY, iterations).withColumnRenamed(
        "node", "product_id"
    )
