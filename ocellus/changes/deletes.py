"""Deletes by predicate and by key, with CASCADE, SET NULL and RESTRICT foreign key actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from ocellus.changes.statements import get_delete_targets, filter_by_kind
from ocellus.functions.amounts import total
from ocellus.model import LINK_DETAIL_TABLES, TABLES
from ocellus.operators.deletion import CascadeDelete
from ocellus.operators.joins import sparse_lookup_join
from ocellus.operators.mutations import exclude_where
from ocellus.operators.relational import union_by_name
from ocellus.outcomes import BLOCKED
from ocellus.session import run_concurrently
from ocellus.sources.exports import (
    EXPORT_BY_TABLE,
    LINK_PARTY_COLUMNS,
    ModelView,
    Source,
    Tables,
    open_exports,
)
from ocellus.sources.scratch import materialize
from ocellus.sources.warehouse import Warehouse


def delete_matching(
    spark: SparkSession,
    source: Source,
    export: str,
    condition: Column,
    output: str | None = None,
) -> DataFrame:
    """Delete an export's rows matching ``condition`` and return the rest. Rows where it evaluates to null are kept."""
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        {export: exclude_where(open_exports(spark, source)[export], condition)}
    )
    return warehouse[export]


def delete_void_purchases(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete purchases whose quantity or billed value is 0 and return the remaining rows."""
    is_void = (col("quantity") == 0) | (col("total_sale_value") == 0)
    return delete_matching(spark, source, "buys_details", is_void, output)


def apply_staff_sales_deletes(sales: DataFrame, statements: DataFrame) -> DataFrame:
    """Filter out the sales of employees targeted by ``delete_staff_sales`` statements."""
    employee_ids = (
        filter_by_kind(statements, "delete_staff_sales")
        .select(col("person_id").alias("emp_person_id"))
        .distinct()
    )
    return sparse_lookup_join(sales, employee_ids, ["emp_person_id"], "left_anti")


def delete_staff_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete all sales of the targeted employees and return the remaining sales. Their ``sells`` links are kept."""
    exports = open_exports(spark, source)
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        {
            "sells_details": apply_staff_sales_deletes(
                exports["sells_details"], exports["change_log"]
            )
        }
    )
    return warehouse["sells_details"]


def _apply_deletion(
    deletion: CascadeDelete, exports: Tables, *tables: str
) -> dict[str, DataFrame]:
    return {
        EXPORT_BY_TABLE[table]: deletion.apply_to(
            table, exports[EXPORT_BY_TABLE[table]]
        )
        for table in tables
    }


def _build_deletion(exports: Tables, table: str) -> CascadeDelete:
    return CascadeDelete(
        ModelView(exports), table, get_delete_targets(exports["change_log"], table)
    )


def delete_warranties_set_null(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the targeted warranties, set ``warr_no`` to null where it references them and return all purchases."""
    exports = open_exports(spark, source)
    warehouse = Warehouse(spark, output)
    warehouse.publish(
        _apply_deletion(
            _build_deletion(exports, "warranty"), exports, "warranty", "buys_details"
        )
    )
    return warehouse["buys_details"]


def delete_links_cascade(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the targeted buys, sells and supplies links and their detail rows, and return delete counts per link.

    Deleting a nonexistent link is a no-op, even if it has orphaned detail rows.
    """
    exports = open_exports(spark, source)
    deletions = run_concurrently(
        spark, lambda link: _build_deletion(exports, link), LINK_DETAIL_TABLES
    )
    updated_exports = {}
    target_dfs = []
    deleted_dfs = []
    for (link, detail_table), deletion in zip(LINK_DETAIL_TABLES.items(), deletions):
        key_cols = [
            lit(link).alias("link"),
            col(TABLES[link].key[0]).alias("party_id"),
            "product_id",
        ]
        updated_exports |= _apply_deletion(deletion, exports, detail_table)
        target_dfs.append(
            get_delete_targets(exports["change_log"], link)
            .toDF(*TABLES[link].key)
            .select(*key_cols)
        )
        deleted_dfs.append(
            deletion.removed(link).select(*key_cols, lit(1).alias("links"))
        )
        deleted_dfs.append(
            deletion.removed(detail_table).select(
                *key_cols, lit(1).alias("details"), "quantity"
            )
        )

    targets = union_by_name(target_dfs).dropna().distinct()
    links = exports["product_links"]
    party_id = coalesce(
        *[
            when(col("link") == link, col(column))
            for link, column in LINK_PARTY_COLUMNS.items()
        ]
    )
    remaining_links = sparse_lookup_join(
        links.withColumn("party_id", party_id), targets, targets.columns, "left_anti"
    )
    Warehouse(spark, output).publish(
        {"product_links": remaining_links.select(*links.columns), **updated_exports}
    )
    return (
        union_by_name([targets, *deleted_dfs])
        .groupBy(*targets.columns)
        .agg(
            total("links").alias("links_deleted"),
            total("details").alias("details_deleted"),
            total("quantity").alias("units_deleted"),
        )
    )


def delete_persons_cascade(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the targeted persons with their roles, contacts and own prescriptions, and report each outcome.

    A person with a buys or sells link is ``blocked`` and not deleted. Foreign keys that reference a
    deleted supervisor or optometrist are set to null, and the referencing rows are kept.
    """
    exports = open_exports(spark, source)
    targets = get_delete_targets(exports["change_log"], "person").dropna().distinct()

    def tag_effect(name: str, df: DataFrame) -> DataFrame:
        return df.select("target.person_id", lit(name).alias("effect"))

    blockers = _build_deletion(exports, "person").blockers().values()
    blocked = materialize(
        union_by_name(tag_effect(BLOCKED, df) for df in blockers).distinct()
    )
    deletion = CascadeDelete(
        ModelView(exports), "person", targets.join(blocked, "person_id", "left_anti")
    )
    Warehouse(spark, output).publish(
        _apply_deletion(deletion, exports, "person", "employee", "prescription")
    )

    nullified_by_table = {
        foreign_key.child: df for foreign_key, df in deletion.cleared().items()
    }
    dfs_by_effect = {
        "contacts_deleted": [deletion.removed("person_contact")],
        "roles_deleted": [
            deletion.removed(role) for role in ("customer", "employee", "optometrist")
        ],
        "prescriptions_deleted": [deletion.removed("prescription")],
        "prescriptions_cleared": [nullified_by_table["prescription"]],
        "subordinates_cleared": [nullified_by_table["employee"]],
    }
    effects = [
        tag_effect(name, df) for name, dfs in dfs_by_effect.items() for df in dfs
    ]

    def count_effect(name: str) -> Column:
        return count_if(col("effect") == name)

    outcome = (
        when(count_effect(BLOCKED) > 0, BLOCKED)
        .when(count_effect("deleted") > 0, "deleted")
        .otherwise("unknown")
    )
    return (
        union_by_name(
            [
                targets,
                blocked,
                tag_effect("deleted", deletion.removed("person")),
                *effects,
            ]
        )
        .groupBy("person_id")
        .agg(
            outcome.alias("outcome"),
            *[count_effect(name).alias(name) for name in dfs_by_effect],
        )
    )


def delete_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the links that block the requested person, product and supplier deletes, without deleting anything.

    ``other_id`` identifies the other side of the link. Targets absent from the result can be deleted.
    """
    exports = open_exports(spark, source)

    def find_blocking_links(table: str) -> DataFrame:
        return union_by_name(
            df.select(
                lit(f"delete_{table}").alias("kind"),
                col("target")[TABLES[table].key[0]].alias("target_id"),
                lit(foreign_key.child).alias("link"),
                *[
                    col(column).alias("other_id")
                    for column in TABLES[foreign_key.child].key
                    if column not in foreign_key.columns
                ],
            )
            for foreign_key, df in _build_deletion(exports, table).blockers().items()
        )

    return union_by_name(
        run_concurrently(spark, find_blocking_links, ("person", "product", "supplier"))
    ).distinct()
