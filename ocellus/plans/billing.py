"""Billing job that generates numbered invoices and credit notes from purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    size,
    sort_array,
    struct,
    when,
    year,
)

from ocellus.functions.amounts import list_value, sum_money, total
from ocellus.functions.fields import any_null
from ocellus.operators.joins import lookup_join
from ocellus.operators.ordered import with_position
from ocellus.sources.exports import Source, exported_rows, open_exports
from ocellus.sources.scratch import scratch_scope
from ocellus.sources.warehouse import Warehouse
from ocellus.views import latest_versions

INVOICES_TABLE = "invoices"

_DOCUMENT_KEY = ["doc_type", "cust_person_id", "buy_date"]
_LINE_COLUMNS = ["product_id", "model", "quantity", "price", "total_sale_value"]
_ADDRESSEE_COLUMNS = ["f_name", "l_name", "street", "city", "state", "zip"]


def customer_invoices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish ``invoices``, one row per document with nested ``buyer`` and ``lines``, and return the document totals.

    The latest version of each purchase is a line item. A buyer's returns on a given day form a credit note
    and the remaining lines an invoice. Numbering restarts at 1 for each type and year, ordered by day and
    buyer. ``is_complete`` is true if the buyer is a customer and every line has a quantity, list price and
    billed value.
    """
    exports = open_exports(spark, source)
    purchases_df = latest_versions(
        exports, "buys_details", by=["cust_person_id", "buy_date"]
    )
    documents_df = (
        lookup_join(purchases_df, exports["products"], "product_id", "left")
        .withColumn(
            "doc_type", when(col("quantity") < 0, "credit_note").otherwise("invoice")
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            count("*").alias("line_count"),
            sum_money(list_value()).alias("list_total"),
            sum_money("total_sale_value").alias("billed_total"),
            bool_or(any_null(["quantity", "price", "total_sale_value"])).alias(
                "has_gaps"
            ),
            sort_array(collect_list(struct(*_LINE_COLUMNS))).alias("lines"),
        )
    )
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        invoices_df = lookup_join(
            _assign_document_numbers(documents_df),
            exported_rows(exports, "customer"),
            "cust_person_id",
            "left",
        ).select(
            *_DOCUMENT_KEY,
            "doc_no",
            "cust_id",
            "line_count",
            "list_total",
            "billed_total",
            (col("is_customer").isNotNull() & ~col("has_gaps")).alias("is_complete"),
            when(col("is_customer"), struct(*_ADDRESSEE_COLUMNS)).alias("buyer"),
            "lines",
        )
        warehouse.publish({INVOICES_TABLE: invoices_df})
    _reconcile(warehouse[INVOICES_TABLE], purchases_df)
    return warehouse[INVOICES_TABLE].drop("buyer", "lines")


def _assign_document_numbers(documents_df: DataFrame) -> DataFrame:
    """Add ``doc_no``, a 1-based sequence number per document type and year.

    A year's documents are too many for one task, so number them in a global sort and subtract each series' offset.
    """
    numbered_df = with_position(
        documents_df.orderBy("doc_type", "buy_date", "cust_person_id"), "position"
    )
    series_df = numbered_df.withColumn("series", struct("doc_type", year("buy_date")))
    offsets_df = series_df.groupBy("series").agg(F.min("position").alias("first"))
    # Broadcast the offsets (two rows per year). Without the hint, Spark shuffles by series before it knows their size.
    joined_df = lookup_join(series_df, broadcast(offsets_df), "series")
    return joined_df.withColumn("doc_no", col("position") - col("first") + 1)


def _reconcile(invoices_df: DataFrame, purchases_df: DataFrame) -> None:
    invoice_totals = tuple(
        invoices_df.agg(total(size("lines")), sum_money("billed_total")).first()
    )
    purchase_totals = tuple(
        purchases_df.agg(count("*"), sum_money("total_sale_value")).first()
    )
    if invoice_totals != purchase_totals:
        raise RuntimeError(
            f"The invoices' lines and billed value are {invoice_totals}, but the purchases' are {purchase_totals}."
        )
