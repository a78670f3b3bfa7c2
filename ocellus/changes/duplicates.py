"""Merge duplicate customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from ocellus.analytics.identity import group_duplicate_persons
from ocellus.functions.amounts import sum_money, total
from ocellus.model import TABLES
from ocellus.operators.joins import lookup_join
from ocellus.operators.mutations import require_no_violations
from ocellus.operators.relational import first_per_group, union_by_name
from ocellus.outcomes import ORPHAN
from ocellus.sources.exports import (
    ModelView,
    Source,
    Tables,
    exported_rows,
    open_exports,
)
from ocellus.sources.scratch import materialize, scratch_scope
from ocellus.sources.warehouse import Warehouse
from ocellus.views import latest_versions

MERGED_CUSTOMERS_TABLE = "merged_customers"


def merge_duplicate_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge each group of duplicate customers into the record with the lowest ID, and return a summary per survivor.

    Groups come from ``group_duplicate_persons``, applied to customers who are not employees. Contacts, buys
    links, purchases and prescriptions are reassigned to the survivor. Phones and product links are
    deduplicated, and the latest versions of purchases are summed by product and date. The four updated
    exports are published together with ``merged_customers``, which maps removed IDs to survivor IDs.
    """
    exports = open_exports(spark, source)
    employee_ids = exports["employees"].select(col("emp_person_id").alias("person_id"))
    warehouse = Warehouse(spark, output)
    with scratch_scope(spark):
        customers = (
            exports["persons"]
            .filter("is_customer")
            .join(employee_ids, "person_id", "left_anti")
        )
        person_mapping = materialize(
            group_duplicate_persons(customers).toDF("person_id", "survivor_id")
        )
        customer_mapping = person_mapping.withColumnRenamed(
            "person_id", "cust_person_id"
        )
        updated_exports = {
            "persons": _merge_persons(exports, person_mapping),
            "product_links": _merge_links(exports["product_links"], person_mapping),
            "buys_details": _merge_customer_purchases(
                exports["buys_details"], customer_mapping
            ),
            "prescriptions": _reassign_to_survivors(
                exports["prescriptions"], customer_mapping, "left"
            ),
        }
        removed_customers = customer_mapping.filter("cust_person_id != survivor_id")
        for name in ("buys", "buys_details", "prescription"):
            customer_ids = ModelView(updated_exports)[name].select("cust_person_id")
            require_no_violations(
                ORPHAN,
                name,
                lookup_join(
                    customer_ids, removed_customers, "cust_person_id", "left_semi"
                ),
            )
        tables = {
            name: df.to(exports[name].schema) for name, df in updated_exports.items()
        }
        warehouse.publish(
            {
                **tables,
                MERGED_CUSTOMERS_TABLE: removed_customers.toDF(
                    "removed_id", "survivor_id"
                ),
            }
        )
    return _summarize_survivors(warehouse)


def _reassign_to_survivors(
    df: DataFrame, id_mapping: DataFrame, how: str = "inner"
) -> DataFrame:
    join_key = id_mapping.columns[0]
    return (
        lookup_join(df, id_mapping, join_key, how)
        .withColumn(join_key, coalesce("survivor_id", join_key))
        .drop("survivor_id")
    )


def _merge_persons(exports: Tables, person_mapping: DataFrame) -> DataFrame:
    """Merge persons, keeping contact order (survivor first) and deduplicating by phone, or email if phone is null."""
    entries = lookup_join(
        exported_rows(exports, "person_contact"), person_mapping, "person_id"
    )
    keyed_entries = entries.withColumn(
        "email_only", when(col("phone").isNull(), col("email"))
    )
    sortable_entry = struct(
        "person_id", "entry_no", struct("phone", "email").alias("entry")
    )
    contacts = (
        first_per_group(
            keyed_entries,
            ["survivor_id", "phone", "email_only"],
            "person_id",
            "entry_no",
        )
        .groupBy("survivor_id")
        .agg(sort_array(collect_list(sortable_entry))["entry"].alias("all_contacts"))
        .withColumnRenamed("survivor_id", "person_id")
    )
    remaining = exports["persons"].join(
        person_mapping.filter("person_id != survivor_id"), "person_id", "left_anti"
    )
    return remaining.join(contacts, "person_id", "left").withColumn(
        "contacts", coalesce("all_contacts", "contacts")
    )


def _merge_links(links: DataFrame, person_mapping: DataFrame) -> DataFrame:
    unaffected = lookup_join(
        links,
        person_mapping.withColumn("link", lit("buys")),
        ["person_id", "link"],
        "left_anti",
    )
    merged = _reassign_to_survivors(
        links.filter("link = 'buys'"), person_mapping
    ).dropDuplicates(["person_id", "product_id"])
    return unaffected.unionByName(merged)


def _merge_customer_purchases(
    purchases: DataFrame, customer_mapping: DataFrame
) -> DataFrame:
    affected, unaffected = (
        lookup_join(purchases, customer_mapping, "cust_person_id", how)
        for how in ("left_semi", "left_anti")
    )
    merged = (
        _reassign_to_survivors(
            latest_versions({"buys_details": affected}, "buys_details"),
            customer_mapping,
        )
        .groupBy(*TABLES["buys_details"].key)
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("quantity", "total_sale_value")
            ],
            *[
                F.max(column).alias(column)
                for column in ("warr_no", "payment_method", "received_at")
            ],
        )
    )
    return unaffected.unionByName(merged)


def _summarize_survivors(warehouse: Warehouse) -> DataFrame:
    store = ModelView(warehouse)
    survivors = warehouse[MERGED_CUSTOMERS_TABLE].groupBy("survivor_id")
    merged_ids = survivors.agg(
        sort_array(collect_list("removed_id")).alias("merged_ids")
    )
    columns_by_table = {
        "person_contact": ["person_id", "phone"],
        "buys": ["cust_person_id", "product_id"],
        "buys_details": ["cust_person_id", "buy_date", "quantity", "total_sale_value"],
        "prescription": ["cust_person_id", "prescription_id"],
    }
    child_dfs = [
        store[name].selectExpr(f"{id_col} AS survivor_id", *columns)
        for name, (id_col, *columns) in columns_by_table.items()
    ]
    combined = union_by_name([warehouse[MERGED_CUSTOMERS_TABLE], *child_dfs])
    survivor_metrics = (
        lookup_join(combined, merged_ids, "survivor_id", "left_semi")
        .groupBy("survivor_id")
        .agg(
            count("phone").alias("phones"),
            count("product_id").alias("buys_links"),
            count("buy_date").alias("purchases"),
            count("prescription_id").alias("prescription_count"),
            total("quantity").alias("units"),
            sum_money("total_sale_value").alias("billed"),
        )
    )
    return merged_ids.join(survivor_metrics, "survivor_id")
