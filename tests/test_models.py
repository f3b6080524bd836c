"""Evaluate the models on holdout data and check that it does not leak into training."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tillstar.models.categories import category_imputation
from tillstar.models.churn import churn_prediction
from tillstar.models.forecast import demand_forecast
from tillstar.models.lost_sales import lost_sales_estimate
from tillstar.models.recommendations import (
    POPULARITY_PRIOR_WEIGHT,
    product_recommendations,
)
from tillstar.models.segments import customer_segments
from tillstar.schema import DELIVERIES_SCHEMA
from tillstar.sources.tables import STAR_FILES
from tillstar.sql_definitions import get_definition


def read_star_rows(data_dir):
    return {name: made_up.read_table(data_dir, name) for name in STAR_FILES.values()}


def write_star_before_cutoff(cutoff, data_dir, output_dir):
    tables = read_star_rows(data_dir)
    excluded_ids = {
        row["transaction_id"]
        for row in tables["dim_transactions"]
        if (row["transaction_date"] or cutoff) >= cutoff
    }
    tables["fact_sales"] = [
        sale
        for sale in tables["fact_sales"]
        if sale["transaction_id"] not in excluded_ids
    ]
    return made_up.write_tables(output_dir, **tables)


def write_single_store_sku_star(output_dir, sales):
    """Write a synthetic star schema with one store and one SKU from (date, customer ID, amount, stock) tuples."""
    return made_up.write_tables(
        output_dir,
        dim_stores=[{"store_id": 1, "store_name": "Hill"}],
        dim_products=[{"product_id": 1, "sku": "A", "category": "Toys"}],
        dim_customers=[
            {"customer_id": customer_id, "customer_email": f"{customer_id}@example.com"}
            for customer_id in {sale[1] for sale in sales}
        ],
        dim_transactions=[
            (transaction_id, sale[0]) for transaction_id, sale in enumerate(sales)
        ],
        fact_sales=[
            (n, n, customer_id, 1, 1, 1.0, amount, stock)
            for n, (_, customer_id, amount, stock) in enumerate(sales)
        ],
    )


def test_churn_prediction_meets_auc_threshold(spark, sample_dir):
    labels_sql = """
        -- uses: purchases
        SELECT customer_email, NOT bool_or(sale_day BETWEEN '2023-10-01' AND '2023-12-31') AS churned
        FROM purchases GROUP BY ALL HAVING min(sale_day) < '2023-10-01'
    """
    predictions_df = churn_prediction(spark, sample_dir)
    assert_same_rows(
        predictions_df.drop("churn_probability"), run_sql(labels_sql, sample_dir)
    )
    customers = predictions_df.toPandas()
    churned_scores, retained_scores = (
        customers.churn_probability[customers.churned == label].to_numpy()
        for label in (True, False)
    )
    assert customers.churn_probability.between(0, 1).all()
    assert (np.sign(churned_scores[:, None] - retained_scores).mean() + 1) / 2 >= 0.78


def test_churn_prediction_has_no_leakage_from_holdout_quarter(
    spark, sample_dir, tmp_path
):
    pre_cutoff_dir = write_star_before_cutoff(
        datetime(2023, 10, 1), sample_dir, tmp_path
    )
    assert_same_rows(
        churn_prediction(spark, pre_cutoff_dir).drop("churned"),
        churn_prediction(spark, sample_dir).drop("churned"),
    )


def test_churn_probability_defaults_to_half_without_training_labels(spark, tmp_path):
    data_dir = write_single_store_sku_star(
        tmp_path, [(datetime(2023, 9, 1), 1, 5.0, 1.0)]
    )
    assert churn_prediction(spark, data_dir).collect() == [("1@example.com", True, 0.5)]


def test_segments_are_compact_and_ordered_by_spend(spark, sample_dir):
    segments_df = customer_segments(spark, sample_dir)
    assert_same_rows(
        segments_df.drop("segment"),
        run_sql(get_definition("shopper_measures"), sample_dir),
    )
    customers = segments_df.toPandas().astype({"monetary": float})
    log_features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(customers.segment).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert customers.groupby("segment").monetary.mean().is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.97
    assert (
        squared_distances[customers.index, customers.segment - 1].sum()
        <= 0.32 * (scaled_features**2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "amounts", [[5.0], [5.0, 9.0], [1.0, 1.01, 1.02, 500.0, 90_000.0]]
)
def test_few_distinct_feature_vectors_each_get_their_own_segment(
    spark, tmp_path, amounts
):
    spends = amounts + amounts[:1] * 200
    data_dir = write_single_store_sku_star(
        tmp_path,
        [
            (datetime(2023, 9, 1), customer_id, amount, 1.0)
            for customer_id, amount in enumerate(spends)
        ],
    )
    actual = {
        (float(row.monetary), row.segment)
        for row in customer_segments(spark, data_dir).collect()
    }
    assert actual == {(amount, segment) for segment, amount in enumerate(amounts, 1)}


def test_forecast_beats_flat_baseline(spark, large_sample_dir):
    forecast = (
        demand_forecast(spark, large_sample_dir)
        .toPandas()
        .astype({"actual_units": float})
    )
    totals = forecast.groupby(["category", "week_start"]).sum(numeric_only=True)
    errors = totals.sub(totals.actual_units, axis=0).abs().sum()
    assert errors.forecast_units <= 0.85 * errors.baseline_units


def test_forecast_reports_actuals_without_leakage(spark, data_dir, tmp_path):
    expected_sql = """
        -- uses: sale_details
        SELECT
          store_name, category, week_start,
          coalesce(sum(rounded_qty) FILTER (sale_day - week_start BETWEEN 0 AND 6), 0) AS actual_units,
          coalesce(sum(rounded_qty) FILTER (DATE '2023-11-06' - sale_day BETWEEN 1 AND 56), 0) / 8 AS baseline_units
        FROM (SELECT *, DATE '2023-11-06' + 7 * unnest(range(8))::INTEGER AS week_start FROM sale_details)
        WHERE qty > 0 AND store_name IS NOT NULL AND category IS NOT NULL
        GROUP BY ALL HAVING min(sale_day) < '2023-11-06'
    """
    forecast_df = demand_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("forecast_units"), run_sql(expected_sql, data_dir)
    )
    assert all(
        0 <= row["forecast_units"] < made_up.INFINITY
        for row in collect_rows(forecast_df)
    )
    pre_cutoff_dir = write_star_before_cutoff(datetime(2023, 11, 6), data_dir, tmp_path)
    assert_same_rows(
        demand_forecast(spark, pre_cutoff_dir).drop("actual_units"),
        forecast_df.drop("actual_units"),
    )


def test_forecast_matches_observed_level_for_short_history(spark, tmp_path):
    sales = [
        (datetime(2023, 11, 5) - timedelta(days=days_ago), 1, 5.0, 9.0)
        for days_ago in range(21)
    ]
    weeks = demand_forecast(
        spark, write_single_store_sku_star(tmp_path, sales)
    ).collect()
    assert [week.forecast_units for week in weeks] == pytest.approx([7.0] * 8)


def get_purchased_skus(data_dir, comparison):
    query = f"""
        -- uses: purchases
        SELECT DISTINCT customer_email, sku, coalesce(lower(max(category) OVER (PARTITION BY sku)), '') AS category
        FROM purchases WHERE sku IS NOT NULL AND sale_day {comparison} '2023-10-01'
    """
    purchases = defaultdict(dict)
    for row in run_sql(query, data_dir):
        purchases[row["customer_email"]][row["sku"]] = row["category"]
    return purchases


def test_recommendations_are_top_scoring_unpurchased_skus(spark, data_dir):
    purchases = get_purchased_skus(data_dir, "<")
    categories = {
        sku: category for skus in purchases.values() for sku, category in skus.items()
    }
    buyer_counts = Counter(sku for skus in purchases.values() for sku in skus)
    category_totals = Counter(categories[sku] for sku in buyer_counts.elements())
    expected = []
    for customer, skus in purchases.items():
        customer_counts = Counter(skus.values())
        affinity = {
            name: customer_counts[name] / total
            + POPULARITY_PRIOR_WEIGHT / buyer_counts.total()
            for name, total in category_totals.items()
        }
        ranked = sorted(
            (-count * affinity[categories[sku]], sku)
            for sku, count in buyer_counts.items()
            if sku not in skus
        )
        for position, (score, sku) in enumerate(ranked[:5], 1):
            expected.append(
                {
                    "customer_email": customer,
                    "position": position,
                    "sku": sku,
                    "score": -score,
                }
            )
    assert_same_rows(product_recommendations(spark, data_dir), expected)


def test_recommendation_hits_match_or_beat_popularity_baseline(spark, large_sample_dir):
    train = get_purchased_skus(large_sample_dir, "<")
    holdout = get_purchased_skus(large_sample_dir, ">=")
    buyer_counts = Counter(sku for skus in train.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    baseline_recs = (
        (customer, sku)
        for customer, skus in train.items()
        for sku in [sku for sku in best_sellers if sku not in skus][:5]
    )
    model_recs = (
        product_recommendations(spark, large_sample_dir)
        .select("customer_email", "sku")
        .collect()
    )
    baseline_hits, model_hits = (
        sum(sku in holdout[customer] for customer, sku in recs)
        for recs in (baseline_recs, model_recs)
    )
    assert model_hits >= baseline_hits


def test_category_imputation_meets_holdout_accuracy_threshold(spark, large_sample_dir):
    holdout = (
        category_imputation(spark, large_sample_dir).where("role = 'test'").toPandas()
    )
    assert (holdout.known_category == holdout.predicted_category).mean() >= 0.75


def test_category_imputation_trains_only_on_latest_records_of_training_skus(
    spark, tmp_path
):
    products = [
        (1, "A1", "Red kettle", "Toys"),
        (2, "A1", "Red kettle", "HOME"),
        (3, "B1", "Wooden kite", "Toys"),
        (4, "B0", "Paper kite", "Secret"),
        (5, "C1", "Steel kettle", ""),
        (6, None, "Steel kettle", "Secret"),
    ]
    assert sorted(
        category_imputation(
            spark, made_up.write_tables(tmp_path, dim_products=products)
        ).collect()
    ) == [
        ("A1", "train", "home", "home"),
        ("B0", "test", "secret", "toys"),
        ("B1", "train", "toys", "toys"),
        ("C1", "missing", None, "home"),
    ]
    single_category_dir = made_up.write_tables(
        tmp_path / "one", dim_products=[(1, "B1", None, "Toys"), (2, "C1", "Cup")]
    )
    assert {
        row.predicted_category
        for row in category_imputation(spark, single_category_dir).collect()
    } == {"toys"}
    no_training_data_dir = made_up.write_tables(
        tmp_path / "other", dim_products=[(1, "B0", None, "Toys")]
    )
    assert category_imputation(spark, no_training_data_dir).collect() == [
        ("B0", "test", "toys", None)
    ]


def test_stockout_is_valued_at_baseline_daily_revenue(spark, tmp_path):
    # The SKU earns 10.00 a day, goes out of stock on day 199 and has no sales for the next 20 days.
    days = [day for day in range(400) if not 200 <= day < 220]
    sales = [
        (
            datetime(2022, 1, 1) + timedelta(days=day),
            1,
            10.0,
            0.0 if day == 199 else 8.0,
        )
        for day in days
    ]
    (estimate,) = lost_sales_estimate(
        spark, write_single_store_sku_star(tmp_path, sales)
    ).collect()
    assert (estimate.store_name, estimate.sku, estimate.stockouts) == ("Hill", "A", 1)
    assert float(estimate.lost_revenue) == pytest.approx(200, rel=0.05)


def test_long_stockout_ends_at_recorded_delivery(spark, tmp_path):
    # The SKU earns 10.00 a day and goes out of stock on days 199 and 499. Each time, the next sale is 90 days later.
    start = datetime(2022, 1, 1)
    days = [day for day in range(700) if not (199 < day < 289 or 499 < day < 589)]
    sales = [
        (start + timedelta(days=day), 1, 10.0, 0.0 if day in (199, 499) else 8.0)
        for day in days
    ]
    deliveries = [
        ("Hill", "A", start + timedelta(days=day), units)
        for day, units in ((199, 5.0), (210, 0.0), (259, 9.0))
    ]
    pq.write_table(
        made_up.make_arrow_table(DELIVERIES_SCHEMA, deliveries),
        tmp_path / "stock_deliveries.parquet",
    )
    (estimate,) = lost_sales_estimate(
        spark, write_single_store_sku_star(tmp_path, sales)
    ).collect()
    assert (
        estimate.stockouts,
        estimate.days_out_of_stock,
        estimate.days_out_at_most,
    ) == (2, 60 + 60, 90 + 90)
    assert float(estimate.lost_revenue) == pytest.approx(
        120 * estimate.usual_daily_revenue, abs=0.01
    )
    assert float(estimate.lost_revenue_at_most) == pytest.approx(1800, rel=0.15)


def test_lost_revenue_is_reported_only_for_store_skus_with_stockouts(spark, data_dir):
    stockouts_sql = "-- uses: sale_details\nSELECT DISTINCT store_name, sku FROM sale_details WHERE stock_on_hand <= 0"
    estimates = collect_rows(lost_sales_estimate(spark, data_dir))
    assert estimates and all(estimate["lost_revenue"] >= 0 for estimate in estimates)
    assert {(e["store_name"], e["sku"]) for e in estimates} <= {
        tuple(row.values()) for row in run_sql(stockouts_sql, data_dir)
    }
