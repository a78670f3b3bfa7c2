"""Star-schema data mart: a purchase fact table with customer, product and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    dayofmonth,
    desc,
    explode,
    month,
    sequence,
    year,
)

from ocellus.functions.periods import (
    month_label,
    quarter_label,
    season_name,
    season_number,
)
from ocellus.model import TABLES
from ocellus.operators.joins import (
    repartition_by_row_count,
    find_existing_keys,
    lookup_join,
)
from ocellus.operators.mutations import require_no_violations
from ocellus.operators.ordered import with_position
from ocellus.operators.relational import first_per_group, union_by_name
from ocellus.outcomes import ORPHAN
from ocellus.sources.exports import Tables
from ocellus.sources.literals import literal_rows
from ocellus.sources.scratch import materialize, materialize_with_metric, scratch_scope
from ocellus.sources.warehouse import Warehouse, Write, append
from ocellus.views import customer_details

FACT_TABLE = "fact_purchase"
CUSTOMERS = "dim_customer"
PRODUCTS = "dim_product"
CALENDAR = "dim_calendar"
DIMENSION_KEYS = {
    CUSTOMERS: "customer_key",
    PRODUCTS: "product_key",
    CALENDAR: "date_key",
}

_PURCHASE_KEY = TABLES["buys_details"].key
_MEASURES = ["quantity", "total_sale_value"]


def extend_mart(warehouse: Warehouse, purchases_df: DataFrame, store: Tables) -> None:
    """Upsert purchases into the mart, keeping the latest received version of each key.

    Newly referenced customers and products get permanent surrogate keys, continuing from the current
    maximum in natural key order. Key 0 is the unknown member. Only the affected month partitions are
    overwritten, and all tables are updated in one commit, so the load is safe to rerun after either
    failure or success.
    """
    with scratch_scope(warehouse.spark):
        facts_df, months = materialize_with_metric(
            purchases_df.select(
                *_PURCHASE_KEY, *_MEASURES, "received_at", _date_key("buy_date")
            ),
            collect_set(month_label("buy_date")),
        )
        new_dimension_rows = {
            CUSTOMERS: _build_new_dimension_rows(
                warehouse,
                CUSTOMERS,
                customer_details(store),
                facts_df,
                "cust_person_id",
            ),
            PRODUCTS: _build_new_dimension_rows(
                warehouse, PRODUCTS, store["product"], facts_df, "product_id"
            ),
            CALENDAR: _build_new_calendar_rows(warehouse, facts_df),
        }
        dimensions = {
            name: union_by_name([df, *_read_if_exists(warehouse, name)])
            for name, df in new_dimension_rows.items()
        }
        existing_dfs = _read_if_exists(warehouse, FACT_TABLE, months)
        row_count = union_by_name([facts_df, *existing_dfs]).count()
        for name, natural_key in (
            (CUSTOMERS, "cust_person_id"),
            (PRODUCTS, "product_id"),
        ):
            facts_df = lookup_join(
                facts_df,
                dimensions[name].select(natural_key, DIMENSION_KEYS[name]),
                natural_key,
                "left",
            )
        versions_df = union_by_name(
            [facts_df.fillna(0, list(DIMENSION_KEYS.values())), *existing_dfs]
        )
        versions_df = repartition_by_row_count(versions_df, row_count, *_PURCHASE_KEY)
        facts_df = materialize(
            first_per_group(versions_df, _PURCHASE_KEY, desc("received_at"))
        )

        for name, key in DIMENSION_KEYS.items():
            unique_keys_df = dimensions[name].groupBy(key).count().filter("count = 1")
            require_no_violations(
                ORPHAN,
                FACT_TABLE,
                facts_df.select(key).distinct().join(unique_keys_df, key, "left_anti"),
            )
        writes = {name: append(df) for name, df in new_dimension_rows.items()}
        warehouse.publish(
            {
                **writes,
                FACT_TABLE: Write(facts_df, month_label("buy_date"), replaces=months),
            }
        )


def mart_sales(warehouse: Warehouse) -> DataFrame:
    """Return all stored facts, enriched with ``state``, ``brand`` and ``season`` from the dimensions."""
    facts_df = warehouse[FACT_TABLE]
    attributes = {CUSTOMERS: "state", PRODUCTS: "brand", CALENDAR: "season"}
    for name, key in DIMENSION_KEYS.items():
        facts_df = lookup_join(
            facts_df, warehouse[name].select(key, attributes[name]), key
        )
    return facts_df.select(
        *_PURCHASE_KEY, *DIMENSION_KEYS.values(), *attributes.values(), *_MEASURES
    )


def _read_if_exists(
    warehouse: Warehouse, name: str, partitions: list[str] | None = None
) -> list[DataFrame]:
    return [warehouse.read(name, partitions)] if name in warehouse else []


def _build_new_dimension_rows(
    warehouse: Warehouse,
    name: str,
    source_df: DataFrame,
    facts_df: DataFrame,
    natural_key: str,
) -> DataFrame:
    surrogate_key = DIMENSION_KEYS[name]
    fact_keys_df = facts_df.select(natural_key).distinct()
    if name not in warehouse:
        initial_df = with_position(
            source_df.join(fact_keys_df, natural_key).orderBy(natural_key),
            surrogate_key,
        )
        return materialize(
            union_by_name(
                [
                    initial_df,
                    literal_rows(warehouse.spark, f"{surrogate_key} bigint", [(0,)]),
                ]
            )
        )
    new_keys_df = fact_keys_df.join(
        find_existing_keys(fact_keys_df, warehouse[name]), natural_key, "left_anti"
    )
    numbered_df = with_position(
        source_df.join(new_keys_df, natural_key).orderBy(natural_key), surrogate_key
    )
    return materialize(
        numbered_df.withColumn(
            surrogate_key,
            col(surrogate_key) + warehouse[name].agg(F.max(surrogate_key)).scalar(),
        )
    )


def _build_new_calendar_rows(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Build the missing calendar rows for the combined date range of the existing calendar and the facts."""
    existing_dfs = _read_if_exists(warehouse, CALENDAR)
    date_range_df = union_by_name(
        [facts_df.select(col("buy_date").alias("day")), *existing_dfs]
    ).agg(sequence(F.min("day"), F.max("day")))
    days_df = date_range_df.select(explode(date_range_df[0]).alias("day"))
    for calendar_df in existing_dfs:
        days_df = days_df.join(calendar_df, "day", "left_anti")
    labels = {
        "month": month_label("day"),
        "quarter": quarter_label("day"),
        "season": season_name(season_number("day")),
    }
    return materialize(days_df.select(_date_key("day"), "day").withColumns(labels))


def _date_key(date_col: str) -> Column:
    return (
        year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
    ).alias("date_key")
