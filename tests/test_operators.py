"""Test the generic operators against brute force, with thresholds low enough to exercise their large-data paths."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import accumulate, combinations, product
from random import Random

import pytest
from pyspark.sql.functions import ceil, col, desc, floor, lit

from ocellus.functions.amounts import rounded_ratio
from ocellus.functions.periods import age_on, months_around, previous_quarter
from ocellus.operators.components import connected_components
from ocellus.operators.hierarchy import resolve_parent_chains, subtree_totals
from ocellus.operators.itemsets import frequent_itemsets
from ocellus.operators.joins import range_join
from ocellus.operators.near_text import near_text_pairs
from ocellus.operators.ordered import (
    running_totals,
    values_at_ranks,
    with_position,
    with_previous,
)
from ocellus.operators.overlap import overlapping_pairs, similar_pairs
from ocellus.operators.pagerank import pagerank
from ocellus.operators.relational import top_in_rankings
from ocellus.sources.literals import literal_rows
from tests.brute_force import edit_distance, ranks_by_power_iteration
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def random():
    return Random(5)


def test_ratios_round_half_away_from_zero_without_double_rounding(spark):
    cases = [
        (201, 200, "1.01"),
        (-201, 200, "-1.01"),
        (10049999999, 10**10, "1.00"),
        (1, 0, None),
        (None, 1, None),
    ]
    df = literal_rows(spark, "part bigint, whole bigint", [case[:2] for case in cases])
    assert_rows(
        df.select(rounded_ratio("part", "whole")),
        [(ratio and Decimal(ratio),) for *_, ratio in cases],
        True,
    )


def test_leap_day_birthday_falls_on_28_february_in_non_leap_years(spark):
    dates_df = literal_rows(
        spark,
        "day date",
        [("2023-02-27",), ("2023-02-28",), ("2024-02-28",), ("2024-02-29",)],
    )
    assert_rows(
        dates_df.select(age_on(col("day"), lit(date(2000, 2, 29)))),
        [(22,), (23,), (23,), (24,)],
        True,
    )


def test_calendar_helpers_handle_year_boundaries():
    assert previous_quarter(date(2025, 3, 31)) == (
        date(2024, 10, 1),
        date(2024, 12, 31),
    )
    assert months_around([date(2024, 1, 5)], 5, 30) == ["2023-12", "2024-01", "2024-02"]
    assert months_around([date(2024, 1, 31)], 0, 30) == [
        "2024-01",
        "2024-02",
        "2024-03",
    ]
    assert months_around([date.min, date.max], 30, 30) == ["0001-01", "9999-12"]


def test_running_totals_row_numbers_and_lag_span_partitions(spark, random, many_tasks):
    rows = [
        (random.choice([1, 1, 1, 2, 3]), step, random.choice([None, -2, 1, 5]))
        for step in range(300)
    ]
    df = literal_rows(spark, "key int, step int, value int", rows).repartition(5)
    groups = [[row for row in rows if row[0] == key] for key in (1, 2, 3)]

    totals_df = running_totals(
        df, ["key"], floor(col("step") / 7), ["step"], {"so_far": col("value")}
    )
    assert_rows(
        totals_df,
        [
            (*row, n)
            for group in groups
            for row, n in zip(group, accumulate(r[2] or 0 for r in group))
        ],
    )

    assert_rows(
        with_position(df.orderBy(desc("step")), "position"),
        [(300 - row[1], *row) for row in rows],
    )

    lag_df = with_previous(df, ["key"], ["step"], ["step"]).select(
        "step", col("previous.step").alias("before")
    )
    assert_rows(
        lag_df,
        [
            (row[1], group[n - 1][1] if n else None)
            for group in groups
            for n, row in enumerate(group)
        ],
    )


def test_values_at_ranks_are_exact(spark, random):
    samples = {
        size: sorted(random.choice([0, random.randint(-50, 50)]) for _ in range(size))
        for size in (1, 2, 200)
    }
    histogram = [
        (group, value, count)
        for group, values in samples.items()
        for value, count in Counter(values).items()
    ]

    result_df = values_at_ranks(
        literal_rows(spark, "group int, value int, count int", histogram),
        lambda n: [lit(1), ceil(n / 5), n],
        7,
    )

    assert_rows(
        result_df,
        [
            (group, v[rank - 1])
            for group, v in samples.items()
            for rank in (1, -(-len(v) // 5), len(v))
        ],
    )


def test_range_join_includes_both_bounds_across_bins(spark):
    ranges = [(1, -7, 9), (1, 4, 4), (2, 0, 3)]
    points = list(product([1, 2, 3], range(-10, 11)))
    joined_df = range_join(
        literal_rows(spark, "key int, point int", points),
        literal_rows(spark, "key int, low int, high int", ranges),
        ["key"],
        col("point"),
        (col("low"), col("high")),
        bin_width=4,
    )
    assert_rows(
        joined_df,
        [
            (k, p, lo, hi)
            for k, p in points
            for key, lo, hi in ranges
            if k == key and lo <= p <= hi
        ],
    )


def test_hierarchy_operators_handle_deep_chains_long_cycles_and_paths_into_cycles(
    spark, random
):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: 999,
        101: 100,
        110: 110,
        111: 110,
    }
    parents |= {200 + n: 200 + (n + 1) % 37 for n in range(37)}
    parents |= {300 + n: 301 + n for n in range(90)} | {390: 391, 391: 390}
    parents |= {500 + n: random.choice(list(parents)) for n in range(100)}
    expected_chains, expected_totals = [], Counter()
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected_totals.update(dict.fromkeys(path, node + 1))
        next_parent = parents[path[-1]]
        if next_parent in path:
            expected_chains.append(
                (node, "loop", None, None, min(path) if next_parent == node else None)
            )
        else:
            expected_chains.append(
                (
                    node,
                    "top" if next_parent is None else "broken",
                    path[-1],
                    len(path) - 1,
                    None,
                )
            )
    nodes_df = literal_rows(spark, "node bigint, parent bigint", parents.items())

    assert_rows(resolve_parent_chains(nodes_df), expected_chains)
    assert_rows(
        subtree_totals(nodes_df.withColumn("weight", col("node") + 1), ["weight"]),
        expected_totals.items(),
    )


def test_connected_components_of_long_path_star_and_cycle_graphs(spark, random):
    path = random.sample(range(2000), 2000)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(5001, 5500)),
        (7000, 7001),
        (7001, 7002),
        (7002, 7000),
    ]

    members = defaultdict(set)
    for node, component in collect_rows(
        connected_components(literal_rows(spark, "a bigint, b bigint", edges))
    ):
        members[component].add(node)

    assert sorted(members.values(), key=min) == [
        set(range(2000)),
        set(range(5000, 5500)),
        {7000, 7001, 7002},
    ]


@pytest.mark.parametrize("large_group", [4, 1000])
def test_overlapping_pairs_are_exact_with_and_without_large_groups(
    spark, random, large_group
):
    groups = [range(60), range(0, 60, 2), range(30)]
    groups += [random.sample(range(60), random.randint(1, 9)) for _ in range(60)]
    group_ids = {
        item: {n for n, group in enumerate(groups) if item in group}
        for item in range(60)
    }
    memberships_df = literal_rows(
        spark,
        "g int, item int",
        [(g, item) for item in group_ids for g in group_ids[item]],
    )
    pairs = [
        (a, b, len(group_ids[a]), len(group_ids[b]), len(group_ids[a] & group_ids[b]))
        for a, b in combinations(group_ids, 2)
    ]

    min_overlap_df = overlapping_pairs(
        memberships_df, ["g"], lambda size: lit(3), lambda a, b: lit(3), large_group
    )
    assert_rows(min_overlap_df, [pair for pair in pairs if pair[4] >= 3])

    min_jaccard_df = overlapping_pairs(
        memberships_df,
        ["g"],
        lambda size: ceil(size / 5),
        lambda a, b: ceil((a + b) / 6),
        large_group,
    )
    assert_rows(
        min_jaccard_df,
        [pair for pair in pairs if 5 * pair[4] >= pair[2] + pair[3] - pair[4]],
    )


def test_sketches_find_similar_pairs_with_fewer_comparisons(spark, random, monkeypatch):
    group_pools = [random.sample(range(8000), 800) for _ in range(20)]
    group_ids = {
        item: {*random.sample(group_pools[item % 20], random.randint(3, 600))}
        for item in range(160)
    }
    group_ids[160] = group_ids[159]
    memberships = [(g, item) for item in group_ids for g in group_ids[item]]
    sketch_groups = []

    def spy_overlapping_pairs(sketches_df, *args, **kwargs):
        sketch_groups.extend(g for (g,) in collect_rows(sketches_df.select("g")))
        return overlapping_pairs(sketches_df, *args, **kwargs)

    monkeypatch.setattr(
        "ocellus.operators.overlap.overlapping_pairs", spy_overlapping_pairs
    )
    actual = set(
        collect_rows(
            similar_pairs(
                spark.createDataFrame(memberships, "g int, item int"), ["g"], 0.2, 64
            )
        )
    )

    pairs = [
        (a, b, len(group_ids[a]), len(group_ids[b]), len(group_ids[a] & group_ids[b]))
        for a, b in combinations(group_ids, 2)
    ]
    expected = {pair for pair in pairs if 5 * pair[4] >= pair[2] + pair[3] - pair[4]}
    assert pairs[-1] in actual <= expected and len(actual) >= 0.98 * len(expected) > 100
    full_self_join_size = sum(
        size**2 for size in Counter(g for g, _ in memberships).values()
    )
    assert (
        sum(size**2 for size in Counter(sketch_groups).values())
        < full_self_join_size / 4
    )


def test_top_in_rankings_flags_top_n_rows_for_each_ranking(spark):
    df = literal_rows(
        spark,
        "g int, a int, b int",
        [(1, 1, 9), (1, 2, 1), (1, 3, 2), (1, 4, 3), (None, 5, None)],
    )

    assert_rows(
        top_in_rankings(df, ["g"], {"by_a": ["a"], "by_b": ["b"]}, 2),
        [
            (1, 1, 9, True, False),
            (1, 2, 1, True, True),
            (1, 3, 2, False, True),
            (None, 5, None, True, True),
        ],
    )


def test_single_skewed_group_generates_no_candidate_pairs(spark):
    skewed_df = spark.range(300_000).selectExpr("0 AS g", "id AS item")
    small_groups_df = spark.range(300_000).selectExpr(
        "explode(array(id div 2 + 1, -id - 1)) AS g", "id AS item"
    )
    extra_df = literal_rows(spark, "g bigint, item bigint", [(10**6, 0), (10**6, 1)])

    pairs_df = overlapping_pairs(
        skewed_df.union(small_groups_df).union(extra_df),
        ["g"],
        lambda size: lit(3),
        lambda a, b: lit(3),
    )

    assert_rows(pairs_df, [(0, 1, 4, 4, 3)])


def test_fuzzy_matching_finds_all_pairs_regardless_of_text_length(spark, random):
    def add_typos(text: str) -> str:
        for _ in range(random.randint(0, 2)):
            index = random.randint(0, len(text))
            text = (
                text[:index]
                + random.choice(["", "a", "é", "😀"])
                + text[index + random.randint(0, 1) :]
            )
        return text

    base_texts = [
        "".join(random.choices("abé😀", k=length))
        for length in [*range(14), 23, 46, 47, 48, 49, 60]
    ]
    rows = [
        (random.randint(0, 1), add_typos(base_text), n)
        for n, base_text in enumerate(base_texts * 16)
    ]
    pair_distances = (
        (a, b, edit_distance(x, y))
        for (g, x, a), (h, y, b) in combinations(rows, 2)
        if g == h
    )

    pairs_df = near_text_pairs(
        literal_rows(spark, "g int, text string, record int", rows), ["g"], tile_size=3
    )

    assert_rows(pairs_df, [pair for pair in pair_distances if pair[2] <= 2])


def test_fuzzy_matching_avoids_all_pairs_comparison_for_common_surname(spark):
    names_df = spark.range(20_000).selectExpr(
        "0 AS g", "left(md5(string(id)), 12) || ' featherstonehaugh' AS text", "id"
    )
    near_duplicate_df = names_df.filter("id = 7").selectExpr(
        "g", "substr(text, 2) || 'e'", "-1"
    )

    assert_rows(
        near_text_pairs(
            names_df.union(near_duplicate_df).withColumnRenamed("id", "record"), ["g"]
        ),
        [(-1, 7, 2)],
    )


@pytest.mark.parametrize("wide_step", [2, 100])
def test_pagerank_matches_power_iteration_with_and_without_wide_steps(
    spark, random, wide_step
):
    steps = [
        tuple(random.sample(range(n), random.randint(1, 6)) for n in (12, 15))
        for _ in range(25)
    ]
    steps.append(([], list(range(16))))
    sources = [
        (n, node, len(src_ids), len(dst_ids))
        for n, (src_ids, dst_ids) in enumerate(steps)
        for node in src_ids
    ]
    targets = [(n, node) for n, (_, dst_ids) in enumerate(steps) for node in dst_ids]

    scores_df = pagerank(
        literal_rows(
            spark,
            "step int, node bigint, source_count bigint, target_count bigint",
            sources,
        ),
        literal_rows(spark, "step int, node bigint", targets),
        ["step"],
        iterations=7,
        wide_step=wide_step,
    )

    assert_rows(scores_df, ranks_by_power_iteration(range(16), steps, 7).items())


def test_frequent_itemsets_of_every_size(spark, random):
    baskets = [random.sample("abcdefgh", random.randint(1, 5)) for _ in range(60)] + [
        list("cdefgh")
    ] * 5
    counts = Counter(
        s
        for basket in baskets
        for size in range(2, 9)
        for s in combinations(sorted(basket), size)
    )
    memberships = [(n, item) for n, basket in enumerate(baskets) for item in basket]

    itemsets_df = frequent_itemsets(
        literal_rows(spark, "basket int, item string", memberships), min_count=5
    )

    assert_rows(
        itemsets_df,
        [(list(items), count) for items, count in counts.items() if count >= 5],
    )
