"""Product and delivery updates. The valid statement with the highest ``change_id`` wins."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, nvl2, when

from ocellus.changes.statements import QUARANTINE_TABLE, filter_by_kind, read_statements
from ocellus.operators.joins import lookup_join, sparse_lookup_join
from ocellus.operators.ordered import running_totals, with_previous
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import Source, open_exports
from ocellus.sources.scratch import materialize
from ocellus.sources.warehouse import Warehouse

# Update kind -> (target column, statement argument holding the new value).
ASSIGNMENTS = {
    "set_size": ("size_mm", "size_mm"),
    "set_price": ("price", "amount"),
    "set_delivery_quantity": ("quantity", "quantity"),
}

PRODUCT_KINDS = ("set_size", "set_price")
DELIVERY_KINDS = ("set_delivery_quantity",)


def get_latest_updates(statements: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Return one row per product, with a struct of the latest ``change_id`` and ``value`` for each kind."""
    agg_exprs = [
        expr(
            f"max(if(kind = '{kind}', struct(change_id, {ASSIGNMENTS[kind][1]} AS value), NULL)) AS {kind}"
        )
        for kind in kinds
    ]
    return filter_by_kind(statements, *kinds).groupBy("product_id").agg(*agg_exprs)


def apply_updates(
    df: DataFrame, statements: DataFrame, kinds: Collection[str]
) -> DataFrame:
    """Apply the latest update of each given kind to ``df`` by ``product_id``. All statements must be valid."""
    updated = sparse_lookup_join(
        df, get_latest_updates(statements, kinds), ["product_id"], "left"
    )
    for kind in kinds:
        column, _ = ASSIGNMENTS[kind]
        updated = updated.withColumn(column, nvl2(kind, f"{kind}.value", column))
    return updated.select(*df.columns)


def _update(
    spark: SparkSession,
    source: Source,
    output: str | None,
    export_name: str,
    kinds: Collection[str],
) -> DataFrame:
    exports = open_exports(spark, source)
    statements = read_statements(exports["change_log"], kinds)
    is_valid = col("fault").isNull()
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        {
            export_name: apply_updates(
                exports[export_name], statements.filter(is_valid), kinds
            ),
            QUARANTINE_TABLE: statements.filter(~is_valid).withColumnRenamed(
                "fault", "outcome"
            ),
        }
    )
    return warehouse[export_name]


def update_products(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply size and price updates and return the products. Sizes that are too long are quarantined."""
    return _update(spark, source, output, "products", PRODUCT_KINDS)


def update_delivery_quantities(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply each quantity update to all deliveries of its product and return the deliveries."""
    return _update(spark, source, output, "supplies_details", DELIVERY_KINDS)


def product_price_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of product list prices, with the change IDs that open and close each version.

    Version 1 is the stored price. A statement that repeats the current price does not create a version.
    """
    exports = open_exports(spark, source)
    initial_prices = exports["products"].select("product_id", "price")
    statements = read_statements(exports["change_log"], ["set_price"]).select(
        "product_id", "change_id", "changed_at", "amount"
    )
    with_previous_amount = with_previous(
        lookup_join(statements, initial_prices, "product_id"),
        ["product_id"],
        ["change_id"],
        ["amount"],
    )
    previous_price = nvl2("previous", "previous.amount", "price")
    price_changes = materialize(
        with_previous_amount.filter(~col("amount").eqNullSafe(previous_price))
    )
    numbered_changes = running_totals(
        price_changes, ["product_id"], col("block"), ["change_id"], {"number": lit(1)}
    )

    # Emit two rows per change: one opens the new version and the other closes the previous one.
    version_boundaries = array(
        expr("struct(number + 1 AS version, amount AS price, true AS opens)"),
        expr("struct(number AS version, NULL AS price, false AS opens)"),
    )
    is_version_start = col("opens")
    return (
        union_by_name(
            [
                initial_prices.withColumn("version", lit(1)),
                numbered_changes.drop("price").select("*", inline(version_boundaries)),
            ]
        )
        .groupBy("product_id", col("version").cast("int").alias("version"))
        .agg(
            F.max("price").alias("price"),
            F.max(when(is_version_start, col("change_id"))).alias("from_change_id"),
            F.max(when(~is_version_start, col("change_id"))).alias("to_change_id"),
            F.max(when(is_version_start, col("changed_at"))).alias("valid_from"),
            F.max(when(~is_version_start, col("changed_at"))).alias("valid_to"),
        )
        .withColumn("is_current", col("to_change_id").isNull())
    )
