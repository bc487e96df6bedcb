"""Tests for model accuracy on held-out outcomes and for handling of edge cases.

All people, contact details and fraudulent payments in these tests are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.plans.models import behaviour
from tallyhouse.plans.models.anomalies import payment_anomaly_scores
from tallyhouse.plans.models.expected_pay import expected_salary_model
from tallyhouse.plans.models.forecast import daily_transactions_forecast
from tallyhouse.plans.models.segments import FEATURE_COLUMNS, user_segments
from tallyhouse.session import run_concurrently
from tests.support import assert_matches_sql, to_multiset, run_sql, write_data_dir

QUERIES = discover_queries()
# Model name -> (prediction columns, SQL definition of its rows and remaining columns).
MODELS = {
    "churn_scores": (["churn_probability"], "churn_outcomes"),
    "renewal_scores": (["renewal_probability"], "renewal_outcomes"),
    "future_spend_scores": (["predicted_spend"], "spend_outcomes"),
    "daily_transactions_forecast": (["forecast_transactions"], "daily_volume"),
    "user_segments": (["segment"], "account_engagement"),
    "expected_salary_model": (["expected_salary", "pay_gap"], "pay_by_hire_date"),
    "payment_anomaly_scores": (
        ["amount_score", "hour_score", "pace_score", "anomaly_score", "main_reason"],
        "scored_payments",
    ),
}
FACT_DATE_COLUMNS = {
    "shop_transactions": "transaction_time",
    "membership_purchases": "purchase_date",
    "user_activity": "activity_date",
}


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize("name", list(MODELS)[:4])
def test_data_after_cutoff_does_not_leak_into_scores(spark, tmp_path, sample_dir, name):
    cutoff = "2025-03-07" if name == "daily_transactions_forecast" else "2025-01-04"
    pre_cutoff_tables = {
        fact_table: run_sql(
            f"FROM {fact_table} WHERE {date_col} < '{cutoff}'", sample_dir
        ).fetchall()
        for fact_table, date_col in FACT_DATE_COLUMNS.items()
    }
    data_dirs = [sample_dir, write_data_dir(tmp_path, **pre_cutoff_tables)]
    full_df, pre_cutoff_df = run_concurrently(
        spark, lambda data_dir: QUERIES[name](spark, data_dir), data_dirs
    ).values()
    (score_col,), definition_name = MODELS[name]
    assert to_multiset(full_df.select(full_df.columns[0], score_col)) == to_multiset(
        pre_cutoff_df.select(full_df.columns[0], score_col)
    )
    assert assert_matches_sql(
        full_df.drop(score_col), f"-- include: {definition_name}", sample_dir
    )


@pytest.mark.parametrize(
    ("model", "least_area"),
    [(behaviour.churn_scores, 0.8), (behaviour.renewal_scores, 0.68)],
)
def test_probabilities_meet_min_auc_and_are_calibrated(
    spark, large_sample_dir, model, least_area
):
    predictions = table(model(spark, large_sample_dir))
    scores = predictions.iloc[:, -2]
    labels = predictions.iloc[:, -1]
    assert scores.between(0, 1).all()
    assert area_under_curve(scores, labels) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_predicted_spend_correlates_with_actual_spend(spark, large_sample_dir):
    spend = table(behaviour.future_spend_scores(spark, large_sample_dir)).astype(float)
    assert spend.predicted_spend.rank().corr(spend.actual_spend.rank()) >= 0.7
    assert spend.predicted_spend.sum() == pytest.approx(
        spend.actual_spend.sum(), rel=0.15
    )


def test_forecast_error_is_near_poisson_noise_floor(spark, large_sample_dir):
    forecast = table(daily_transactions_forecast(spark, large_sample_dir))
    mae = (forecast.forecast_transactions - forecast.actual_transactions).abs().mean()
    assert mae <= 1.25 * math.sqrt(forecast.actual_transactions.mean())


def test_forecast_uses_oldest_day_of_history(spark, tmp_path):
    def compute_forecast_total(extra_on_oldest_day: int) -> float:
        start = datetime(2024, 1, 1)
        timestamps = [start + timedelta(days=day) for day in range(431)] + [
            start
        ] * extra_on_oldest_day
        rows = [
            (row_pos, "T", "1", "1", str(ts), ts)
            for row_pos, ts in enumerate(timestamps)
        ]
        data_dir = write_data_dir(
            tmp_path / str(extra_on_oldest_day), shop_transactions=rows
        )
        return table(
            daily_transactions_forecast(spark, data_dir)
        ).forecast_transactions.sum()

    assert compute_forecast_total(0) == pytest.approx(28) != compute_forecast_total(50)


def test_reported_fraud_scores_higher_than_other_payments(spark, large_sample_dir):
    reports = run_sql("SELECT transaction_id FROM fraud_reports", large_sample_dir).df()
    scores = table(payment_anomaly_scores(spark, large_sample_dir))
    is_fraud = scores.transaction_id.isin(reports.transaction_id)
    assert area_under_curve(scores.anomaly_score, is_fraud) >= 0.75


def test_expected_salary_depends_only_on_department_and_hire_date(spark, sample_dir):
    pay = table(expected_salary_model(spark, sample_dir))
    assert (
        pay.groupby(["department_id", "hire_date"]).expected_salary.nunique().max() == 1
    )
    assert (
        pay.pay_gap.abs().median()
        <= 0.6 * (pay.salary - pay.salary.median()).abs().median()
    )


def test_segments_form_compact_clusters(spark, sample_dir):
    users = table(user_segments(spark, sample_dir))
    features = np.log1p(users[list(FEATURE_COLUMNS)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert squared_distances[users.index, users.segment].sum() <= 0.35 * features.size


def test_injected_anomalies_score_highest(spark, tmp_path):
    rng = random.Random(3)
    start = datetime(2024, 1, 1, 13)
    baseline = [
        (
            f"T{user}-{week}",
            user,
            20 * user + rng.randrange(5),
            start + timedelta(weeks=week),
        )
        for user in range(1, 6)
        for week in range(60)
    ]
    anomalies = [
        ("amount", 1, 5000, start + timedelta(days=3)),
        ("hour", 2, 42, start + timedelta(days=3, hours=14)),
        ("pace", 3, 62, start + timedelta(seconds=5)),
    ]
    rows = [
        (n, *map(str, row), start)
        for n, row in enumerate([*baseline, *baseline[:3], *anomalies])
    ]
    scores_df = payment_anomaly_scores(
        spark, write_data_dir(tmp_path, shop_transactions=rows)
    )
    top_anomalies = table(scores_df).nlargest(3, "anomaly_score")
    assert list(top_anomalies.transaction_id) == list(top_anomalies.main_reason)
