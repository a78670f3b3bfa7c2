"""Test that the models beat simple baselines on held-out data, avoid data leakage and handle dirty input."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from ocellus.learning.demand import demand_forecast
from ocellus.learning.pricing import list_price_model
from ocellus.learning.propensity import repeat_purchase_model, warranty_claim_model
from ocellus.learning.recommendations import product_recommendations
from ocellus.learning.segments import RFM_COLUMNS, customer_segments
from ocellus.sources.warehouse import Warehouse
from ocellus.sql import read_sql
from tests.brute_force import area_under_roc
from tests.comparison import assert_rows, collect_rows, run_sql
from tests.datasets import product, make_purchase, read_exports

# Reference SQL query for each model. It covers every output column except the last, which is the prediction.
KNOWN_COLUMNS = {
    warranty_claim_model: "recent_warranty_claims",
    repeat_purchase_model: "returning_buyers",
    list_price_model: "held_out_prices",
    customer_segments: "customer_measures",
    demand_forecast: "actual_demand",
}


@pytest.mark.parametrize("job", KNOWN_COLUMNS, ids=lambda job: job.__name__)
def test_models_score_expected_rows_on_dirty_data(spark, messy, job):
    rows = collect_rows(job(spark, messy))

    assert_rows(
        [row[:-1] for row in rows],
        run_sql(messy, read_sql("ocellus.learning", KNOWN_COLUMNS[job]))[1],
    )
    assert all(np.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


@pytest.mark.parametrize(
    "job", [*KNOWN_COLUMNS, product_recommendations], ids=lambda job: job.__name__
)
def test_models_return_no_rows_for_empty_tables(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_claim_model_meets_auc_threshold_without_label_leakage(
    spark, medium, exports, tmp_path
):
    scores = (
        warranty_claim_model(spark, medium, tmp_path).toPandas().set_index("warr_no")
    )

    auc = area_under_roc(scores.claimed, scores.claim_probability)
    assert auc >= 0.62
    assert abs(scores.claim_probability.mean() - scores.claimed.mean()) <= 0.03
    assert Warehouse(spark, tmp_path)[
        "claim_evaluation"
    ].first().area_under_roc == pytest.approx(auc, abs=1e-12)

    tables = read_exports(medium)
    for row in tables["warranties"]:
        row["status"] = "Claimed" if row["warr_no"] in scores.index else row["status"]
    rescored_df = warranty_claim_model(spark, exports(**tables)).select(
        "warr_no", "claim_probability"
    )
    assert_rows(rescored_df, scores.claim_probability.items())


def history_before(source_dir: str, cutoff: date) -> dict:
    tables = read_exports(source_dir)
    return {
        **tables,
        "buys_details": [
            row for row in tables["buys_details"] if row["buy_date"] < cutoff
        ],
    }


def test_repeat_purchase_model_beats_recency_baseline_without_temporal_leakage(
    spark, medium, exports
):
    scores = repeat_purchase_model(spark, medium).toPandas().set_index("cust_person_id")

    recency_auc = area_under_roc(scores.bought_again, -scores.recency_days)
    assert area_under_roc(scores.bought_again, scores.probability) > recency_auc
    assert abs(scores.probability.mean() - scores.bought_again.mean()) <= 0.08
    history_only_df = repeat_purchase_model(
        spark, exports(**history_before(medium, date(2024, 10, 1)))
    )
    assert_rows(
        history_only_df.select("cust_person_id", "probability"),
        scores.probability.items(),
    )


def test_forecast_beats_prior_year_mean_without_temporal_leakage(
    spark, large, messy, exports
):
    forecasts = demand_forecast(spark, large).toPandas()

    errors = (
        forecasts[["forecast_units", "baseline_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.95 * errors.baseline_units
    history_only_df = demand_forecast(
        spark, exports(**history_before(messy, date(2024, 7, 1)))
    )
    assert_rows(
        history_only_df.drop("actual_units"),
        collect_rows(demand_forecast(spark, messy).drop("actual_units")),
    )


def test_seasonal_factors_average_each_month_over_observed_years(
    spark, exports, tmp_path
):
    monthly_units = {f"{2022 + n // 12}-{n % 12 + 1:02}-01": 10 for n in range(30)} | {
        "2022-01-01": 46
    }
    source_dir = exports(
        products=[product(1, brand="A", category="Frames")],
        buys_details=[
            make_purchase(1, 1, day, quantity)
            for day, quantity in monthly_units.items()
        ],
    )

    demand_forecast(spark, source_dir, tmp_path)

    # January (step 6 from July) averages 22 units; every other month averages 10.
    seasonal_factors_df = Warehouse(spark, tmp_path)["demand_factors"].select(
        "step", "season"
    )
    assert_rows(
        seasonal_factors_df,
        [(step, (22 if step == 6 else 10) / 11) for step in range(12)],
    )


def test_price_model_beats_median_baseline_without_label_leakage(
    spark, medium, exports
):
    prices = (
        list_price_model(spark, medium)
        .toPandas()
        .set_index("product_id")
        .astype({"price": float})
    )

    held_out = prices[prices.held_out]
    training = prices[~prices.held_out & (prices.price > 0)]
    baseline_mae = (held_out.price - training.price.median()).abs().mean()
    assert (
        held_out.price - held_out.suggested_price
    ).abs().mean() <= 0.6 * baseline_mae
    products = read_exports(medium)["products"]
    altered_products = [
        {**row, "price": 1} if row["product_id"] in held_out.index else row
        for row in products
    ]
    rescored_df = list_price_model(spark, exports(products=altered_products)).select(
        "product_id", "suggested_price"
    )
    assert_rows(rescored_df, prices.suggested_price.items())


def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, medium, tmp_path
):
    customers = customer_segments(spark, medium, tmp_path).toPandas()

    features = np.log1p(customers[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), customers.segment].sum()
        <= 0.35 * features.size
    )
    profiles_df = Warehouse(spark, tmp_path)["segment_profiles"]
    assert_rows(
        profiles_df.select("segment", "customers"),
        customers.segment.value_counts().items(),
    )


def get_owned_and_future_products(source_dir: str) -> tuple[dict, dict]:
    owned, future = defaultdict(set), defaultdict(set)
    for buyer, item, in_history in run_sql(
        source_dir, read_sql("ocellus.learning", "first_purchases")
    )[1]:
        (owned if in_history else future)[buyer].add(item)
    return owned, future


def collect_recommendation_lists(recommendations_df) -> dict:
    recommendations = defaultdict(list)
    for buyer, *entry in sorted(collect_rows(recommendations_df)):
        recommendations[buyer].append(entry)
    return recommendations


def test_recommends_up_to_ten_top_scoring_unowned_products_per_buyer(
    spark, messy, tmp_path
):
    owned, _ = get_owned_and_future_products(messy)
    catalogue = set().union(*owned.values())

    recommendations = collect_recommendation_lists(
        product_recommendations(spark, messy, tmp_path)
    )

    warehouse = Warehouse(spark, tmp_path)
    brand_affinity = {
        (buyer, brand): count
        for buyer, brand, count in collect_rows(warehouse["brand_tastes"])
    }
    products = warehouse["product_popularity"].collect()
    assert set(recommendations) == {
        buyer for buyer in owned if catalogue - owned[buyer]
    }
    for buyer, entries in recommendations.items():
        ranks, items, scores = zip(*entries)
        candidates = catalogue - owned[buyer]
        assert ranks == tuple(range(1, min(10, len(candidates)) + 1))
        assert len(set(items) & candidates) == len(items)
        unowned = [row for row in products if row.product_id in candidates]
        candidate_scores = [
            brand_affinity.get((buyer, row.brand), 0) * row.brand_share + row.pull
            for row in unowned
        ]
        assert list(scores) == sorted(candidate_scores, reverse=True)[:10]


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium, tmp_path):
    owned, future = get_owned_and_future_products(medium)
    catalogue = set().union(*owned.values())
    ranking = sorted(
        catalogue,
        key=lambda item: (-sum(item in items for items in owned.values()), item),
    )
    eval_buyers = [buyer for buyer in owned if future[buyer] & catalogue]

    recommendations = collect_recommendation_lists(
        product_recommendations(spark, medium, tmp_path)
    )

    hits = sum(
        any(item in future[buyer] for _, item, _ in recommendations[buyer])
        for buyer in eval_buyers
    )
    baseline = {
        buyer: [item for item in ranking if item not in owned[buyer]][:10]
        for buyer in eval_buyers
    }
    baseline_hits = sum(
        not future[buyer].isdisjoint(baseline[buyer]) for buyer in eval_buyers
    )
    assert hits > baseline_hits
    evaluation_df = Warehouse(spark, tmp_path)["recommendation_evaluation"]
    assert_rows(
        evaluation_df,
        [(len(eval_buyers), hits / len(eval_buyers), baseline_hits / len(eval_buyers))],
    )
