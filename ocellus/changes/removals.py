"""Resolve which deletes succeed when inserted pairs block deletes and deletes orphan later inserts.

A *request* is a delete of a ``row`` that no stored pair blocks. A *hold* is an inserted pair: unless
either parent row was deleted earlier, it blocks deletes of both until the pair is deleted at ``ended``.

Most holds can be resolved in bulk because the outcome for their other parent is already known. Bulk passes
repeat as long as each one at least halves the unresolved holds. The rest form dependency chains, and each
connected component is scanned once, in order, by one task, so the pass count is independent of chain length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, expr, inline

from ocellus.changes.statements import ran_earlier
from ocellus.operators.components import connected_components
from ocellus.operators.joins import flag_matches, lookup_join
from ocellus.operators.ordered import running_totals
from ocellus.operators.relational import union_by_name
from ocellus.sources.scratch import materialize, materialize_with_metric, release


def resolve_deletes(requests: DataFrame, holds: DataFrame) -> DataFrame:
    """Return each deleted ``row``, with the ``change_id`` of the successful request as ``removed``.

    Both inputs have ``row``, ``change_id`` and ``block`` columns. ``holds`` also has ``partner`` (the other
    parent row), plus ``ended`` and ``ended_block``, which are null if the pair is never deleted.
    """
    requests = materialize(requests)
    symmetric_holds = union_by_name(
        [holds, holds.withColumns({"row": col("partner"), "partner": col("row")})]
    )
    holds, unresolved_count = materialize_with_metric(
        _filter_to_requested_rows(symmetric_holds, requests), count("*")
    )
    previous_count = inf
    while 0 < unresolved_count <= previous_count / 2:
        stale_dfs = (requests, holds)
        previous_count = unresolved_count
        requests, unresolved_holds = _settle_plain_holds(requests, holds)
        holds, unresolved_count = materialize_with_metric(
            _filter_to_requested_rows(unresolved_holds, requests), count("*")
        )
        release(*stale_dfs)
    return materialize(
        _resolve_sequentially(requests, holds)
        if unresolved_count
        else _get_earliest_requests(requests)
    )


def _get_earliest_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy("row").agg(F.min("change_id").alias("removed"))


def _filter_to_requested_rows(holds: DataFrame, requests: DataFrame) -> DataFrame:
    return lookup_join(holds, requests.select("row").distinct(), "row", "left_semi")


def _settle_plain_holds(
    requests: DataFrame, holds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the requests not blocked by a confirmed hold, and the holds that remain unresolved.

    A hold is confirmed if its partner has no earlier request, and discarded if the partner has one and no holds.
    """
    partner_requests = flag_matches(
        _get_earliest_requests(requests), holds.select("row").distinct(), "held"
    )
    joined = lookup_join(
        holds,
        partner_requests.toDF("partner", "partner_asked", "partner_held"),
        "partner",
        "left",
    )
    start_event = expr("struct(change_id, block, 1 AS delta)")
    end_event = expr("struct(ended AS change_id, ended_block AS block, -1 AS delta)")
    hold_deltas = (
        joined.filter(~ran_earlier("partner_asked"))
        .select("row", inline(array(start_event, end_event)))
        .dropna()
    )
    timeline = union_by_name([requests, hold_deltas])
    hold_counts = running_totals(
        timeline, ["row"], col("block"), ["change_id"], {"holding": col("delta")}
    )
    unblocked_requests = materialize(
        hold_counts.filter("delta IS NULL AND holding = 0").select(*requests.columns)
    )
    return unblocked_requests, joined.filter(
        ran_earlier("partner_asked") & col("partner_held")
    ).select(*holds.columns)


def _resolve_sequentially(requests: DataFrame, holds: DataFrame) -> DataFrame:
    """Process each component's requests and holds in log order, tracking how long each row stays blocked."""

    def resolve_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        component = None
        deleted_rows = set()
        hold_end_by_row = {}
        for batch in batches:
            success_mask = []
            for event in batch.to_pylist():
                if event["component"] != component:
                    component = event["component"]
                    deleted_rows = set()
                    hold_end_by_row = {}
                row = event["row"]
                partner = event["partner"]
                hold_end = hold_end_by_row.get(event["row"], -inf)
                success_mask.append(
                    partner is None
                    and row not in deleted_rows
                    and hold_end < event["change_id"]
                )
                if success_mask[-1]:
                    deleted_rows.add(row)
                elif partner is not None and partner not in deleted_rows:
                    hold_end_by_row[row] = max(
                        hold_end, inf if event["ended"] is None else event["ended"]
                    )
            yield batch.filter(pa.array(success_mask)).select(
                ["row", "change_id"]
            ).rename_columns(["row", "removed"])

    components = connected_components(
        holds.select("row", "partner").distinct().toDF("a", "b")
    ).toDF("row", "component")
    return (
        lookup_join(union_by_name([requests, holds]), components, "row", "left")
        .select(
            coalesce("component", "row").alias("component"),
            "change_id",
            "row",
            "partner",
            "ended",
        )
        .repartition("component")
        .sortWithinPartitions("component", "change_id")
        .mapInArrow(resolve_partition, "row string, removed bigint")
    )
