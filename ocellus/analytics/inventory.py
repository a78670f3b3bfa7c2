"""Stock levels, restocking and cost of goods sold.

Movements are aggregated per product and day before any window function runs, so a window partition
has at most one row per calendar day, regardless of sales volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    when,
)

from ocellus.functions.amounts import MONEY_TOTAL_TYPE, zero_if_null, total
from ocellus.functions.periods import (
    REPORTING_DATE,
    month_label,
    resolve_as_of,
    previous_quarter,
)
from ocellus.operators.joins import as_of_join, range_join
from ocellus.operators.ordered import running_totals
from ocellus.operators.relational import first_per_group
from ocellus.sources.exports import Source, Tables, open_exports, open_store
from ocellus.sources.scratch import materialize
from ocellus.views import monthly_units, stock_movements

DEMAND_DAYS = 90
COVER_DAYS = 30

# Bin size, in delivered units, for the range join between sales and deliveries.
_UNITS_PER_BIN = 1024


def _get_stock_movements(tables: Tables, until: date | None = None) -> DataFrame:
    movements = stock_movements(tables["supplies_details"], tables["buys_details"])
    return movements if until is None else movements.filter(col("stock_date") <= until)


def _build_stock_ledger(movements: DataFrame) -> DataFrame:
    daily_totals = movements.groupBy("product_id", "stock_date").agg(
        total("units_in").alias("units_in"), total("units_out").alias("units_out")
    )
    running_window = (
        Window.partitionBy("product_id")
        .orderBy("stock_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn(
        "closing_stock", F.sum(col("units_in") - col("units_out")).over(running_window)
    )


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return units in, units out and closing stock for each product and day with a movement.

    Stock starts at 0 and goes negative when sales exceed deliveries.
    """
    return _build_stock_ledger(_get_stock_movements(open_store(spark, source)))


def stockout_periods(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return the periods of consecutive days, up to ``as_of``, on which a product closed out of stock."""
    as_of = resolve_as_of(as_of)
    product_window = Window.partitionBy("product_id").orderBy("stock_date")
    in_stock = col("closing_stock") > 0
    ledger = _build_stock_ledger(
        _get_stock_movements(open_store(spark, source), until=as_of)
    ).withColumns(
        {
            "holds_until": coalesce(
                date_sub(lead("stock_date").over(product_window), 1), lit(as_of)
            ),
            # Gaps and islands: rows in one stockout period share the same running count of in-stock days.
            "run": count(when(in_stock, 1)).over(product_window),
        }
    )
    stockouts = (
        ledger.filter(~in_stock)
        .groupBy("product_id", "run")
        .agg(
            F.min("stock_date").alias("start_date"),
            F.max("holds_until").alias("end_date"),
            F.min("closing_stock").alias("lowest_stock"),
            F.sum("units_out").alias("units_sold"),
        )
    )
    return stockouts.select(
        "product_id",
        "start_date",
        "end_date",
        (datediff("end_date", "start_date") + 1).alias("days"),
        "lowest_stock",
        "units_sold",
        (col("end_date") == as_of).alias("ongoing"),
    )


def restock_list(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return products whose stock will not cover 30 days of demand, based on the last 90 days of sales.

    Each row includes the units to order and the supplier whose latest known unit cost is lowest.
    """
    as_of = resolve_as_of(as_of)
    exports = open_exports(spark, source)
    is_recent = col("stock_date") >= as_of - timedelta(days=DEMAND_DAYS)
    target_stock = ceil(col("sold_90_days") * COVER_DAYS / DEMAND_DAYS)
    understocked = (
        _get_stock_movements(exports, until=as_of - timedelta(days=1))
        .groupBy("product_id")
        .agg(
            (total("units_in") - total("units_out")).alias("on_hand"),
            total(when(is_recent, col("units_out"))).alias("sold_90_days"),
        )
        .withColumn("order_units", target_stock - col("on_hand"))
        .filter("sold_90_days > 0 AND order_units > 0")
        .join(exports["products"].select("product_id"), "product_id")
    )
    priced_deliveries = exports["supplies_details"].filter(
        (col("supply_date") < as_of) & col("unit_cost").isNotNull()
    )
    latest_costs = first_per_group(
        priced_deliveries,
        ["product_id", "supplier_id"],
        desc("supply_date"),
        desc("received_at"),
    )
    cheapest_suppliers = first_per_group(
        latest_costs, ["product_id"], "unit_cost", "supplier_id"
    )
    return understocked.join(
        cheapest_suppliers.select("product_id", "supplier_id", "unit_cost"),
        "product_id",
        "left",
    )


def unsold_products(
    spark: SparkSession, source: Source, as_of: date | None = REPORTING_DATE
) -> DataFrame:
    """Return products with no sales in the quarter before ``as_of``, with their quarter-end stock.

    These products never appear in ``underperforming_products``. Returns do not count as sales.
    """
    as_of = resolve_as_of(as_of)
    store = open_store(spark, source)
    quarter_start, quarter_end = previous_quarter(as_of)
    stock = (
        _get_stock_movements(store, until=quarter_end)
        .groupBy("product_id")
        .agg(
            F.max(when(col("units_out") > 0, col("stock_date"))).alias("last_sold"),
            (total("units_in") - total("units_out")).alias("on_hand"),
        )
    )
    return (
        store["product"]
        .join(stock, "product_id", "left")
        .filter(col("last_sold").isNull() | (col("last_sold") < quarter_start))
        .select(
            "product_id",
            "model",
            "last_sold",
            zero_if_null("on_hand").alias("on_hand"),
            (greatest("on_hand", lit(0)) * col("price"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("list_value"),
        )
    )


def purchase_cost_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Return each purchase with its gross profit and the latest unit cost as of the purchase date.

    Ties between same-day deliveries are broken by latest ``received_at``, then lowest ``supplier_id``.
    """
    exports = open_exports(spark, source)
    priced_deliveries = exports["supplies_details"].filter(col("unit_cost").isNotNull())
    daily_costs = first_per_group(
        priced_deliveries,
        ["product_id", "supply_date"],
        desc("received_at"),
        "supplier_id",
    ).selectExpr(
        "product_id",
        "supply_date AS buy_date",
        "supply_date AS cost_date",
        "supplier_id",
        "unit_cost",
    )
    profit = col("total_sale_value") - col("quantity") * col("unit_cost")
    return as_of_join(
        exports["buys_details"], daily_costs, ["product_id"], "buy_date"
    ).select(
        "cust_person_id",
        "product_id",
        "buy_date",
        "received_at",
        "cost_date",
        "supplier_id",
        "unit_cost",
        profit.cast(MONEY_TOTAL_TYPE).alias("gross_profit"),
    )


def fifo_cost_of_goods(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly FIFO cost of goods sold per product: the nth unit sold is the nth unit delivered.

    A sale may be matched to a later delivery, like a back order. Units sold in excess of total deliveries
    are not covered and have zero cost. Returns are excluded from both sales and deliveries.
    """
    exports = open_exports(spark, source)
    lots = materialize(_build_delivery_lots(exports["supplies_details"]))
    delivered_totals = lots.groupBy("product_id").agg(
        F.max("last_unit").alias("delivered")
    )

    product_window = Window.partitionBy("product_id").orderBy("month")
    monthly_sales = (
        monthly_units(exports["buys_details"].filter("quantity > 0"))
        .withColumnRenamed("units", "units_sold")
        .join(delivered_totals, "product_id", "left")
        .withColumn(
            "taken",
            least(F.sum("units_sold").over(product_window), zero_if_null("delivered")),
        )
    )
    # Join only the last lot consumed in each month, which is enough to derive the cumulative cost to date.
    lot_range = (col("last_unit") - col("units") + 1, col("last_unit"))
    month_end_lots = range_join(
        monthly_sales,
        lots,
        ["product_id"],
        col("taken"),
        lot_range,
        _UNITS_PER_BIN,
        "left",
    )
    cumulative_cost = zero_if_null(
        col("cost_through") - (col("last_unit") - col("taken")) * col("unit_cost")
    )
    return month_end_lots.withColumn("spent", cumulative_cost).select(
        "product_id",
        month_label("month").alias("year_month"),
        "units_sold",
        (col("taken") - zero_if_null(lag("taken").over(product_window))).alias(
            "units_covered"
        ),
        (col("spent") - zero_if_null(lag("spent").over(product_window)))
        .cast(MONEY_TOTAL_TYPE)
        .alias("cost_of_goods"),
    )


def _build_delivery_lots(deliveries: DataFrame) -> DataFrame:
    """Build FIFO lots per product, with cumulative units (``last_unit``) and cost (``cost_through``)."""
    order_by = ["supply_date", "supplier_id", "received_at"]
    lots = (
        deliveries.filter("quantity > 0")
        .groupBy("product_id", *order_by, zero_if_null("unit_cost").alias("unit_cost"))
        .agg(F.sum("quantity").alias("units"))
    )
    totals = {
        "last_unit": col("units"),
        "cost_through": col("units") * col("unit_cost"),
    }
    lots_with_totals = running_totals(
        lots, ["product_id"], col("supply_date"), order_by, totals
    )
    return lots_with_totals.drop(*order_by)
