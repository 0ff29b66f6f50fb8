"""Tests that the models outperform naive baselines on held-out data without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.datasets import write_tables
from tests.support import data_dir, make_df, values
from tideline.models.demand import DemandModel
from tideline.models.next_page import NextPageModel
from tideline.plans.clicks.predictions import predict_delayed_clicks, predict_next_page
from tideline.plans.orders.forecasts import forecast_order_counts
from tideline.sources.datasets import read_table
from tideline.sources.schemas import CLICKS, ORDERS

HOUR = 3_600


def _generate_bursty_orders() -> list[dict]:
    rng = np.random.default_rng(2)
    orders = [
        (None, 5),
        ("1000", None),
        ("new", 170 * 60),
        ("rare", 0),
        ("1000", 179 * 60),
    ]
    for minute in range(180):
        for product, base_rate in {"1000": 6, "1000 ": 2, "": 1}.items():
            count = rng.poisson(base_rate * (5 if minute // 20 % 2 else 1))
            orders += [(product, minute * 60 + 59.999)] * count
    return [
        {"seq": seq, "product_id": product, "event_time": event_time}
        for seq, (product, event_time) in enumerate(orders)
    ]


def _generate_patterned_clicks() -> list[dict]:
    """Generate clicks that are usually delayed for every fourth user and mostly follow a fixed page cycle."""
    rng = Random(4)
    pages = ["/", "/a", "/A", "", "/a/1"]
    page_index_by_user = defaultdict(int)
    clicks = []
    for seq in range(2_401):
        user_id = rng.choice([None, *range(20 if seq < 2_000 else 22)])
        page_index_by_user[user_id] += 1 if rng.random() < 0.7 else rng.randrange(5)
        delay = (
            5.001
            if rng.random()
            < (0.8 if user_id is not None and user_id % 4 == 0 else 0.05)
            else 5
        )
        url = None if seq % 50 == 7 else pages[page_index_by_user[user_id] % len(pages)]
        event_time = None if seq % 50 == 9 else seq * 6 - delay
        click = {
            "seq": seq,
            "user_id": user_id,
            "url": url,
            "partition_no": seq // 1_000,
        }
        clicks.append({**click, "event_time": event_time, "arrival_time": seq * 6})
    return clicks


@pytest.fixture(scope="module", params=["built", "sf0.01"])
def folder(request, tmp_path_factory) -> str:
    if request.param != "built":
        return data_dir(request.param)
    tables = {
        ORDERS.name: _generate_bursty_orders(),
        CLICKS.name: _generate_patterned_clicks(),
    }
    return write_tables(tmp_path_factory.mktemp("models"), tables)


def _seconds_to_millis(seconds: float) -> int:
    return round(seconds * 1000)


def test_forecast_outperforms_mean_and_previous_minute_baselines(spark, folder):
    orders = values(
        read_table(spark, folder, ORDERS).select("product_id", "event_time").dropna()
    )
    counts = Counter((product, int(event_time // 60)) for product, event_time in orders)
    first_minute, last_minute = (
        agg_fn(minute for _, minute in counts) for agg_fn in (min, max)
    )
    test_minutes = range(last_minute - 59, last_minute + 1)
    train_counts = Counter(
        product
        for product, event_time in orders
        if event_time // 60 < test_minutes.start
    )
    test_keys = [
        (product, minute) for product in sorted(train_counts) for minute in test_minutes
    ]

    actual = values(forecast_order_counts(spark, folder))
    assert [row[:3] for row in actual] == [
        (product, minute * 60, counts[product, minute]) for product, minute in test_keys
    ]
    observed, forecast = np.array([row[2:] for row in actual]).T
    mean_baseline = [
        train_counts[product] / (test_minutes.start - first_minute)
        for product, _ in test_keys
    ]
    lag_baseline = [counts[product, minute - 1] for product, minute in test_keys]
    assert forecast.min() >= 0
    assert np.linalg.norm(observed - forecast) < min(
        np.linalg.norm(observed - mean_baseline),
        np.linalg.norm(observed - lag_baseline),
    )


def test_sparse_fit_matches_dense_least_squares(spark):
    grid = np.random.default_rng(1).poisson([[3], [0.3], [0.02], [0.02]], size=(4, 120))
    grid[:, 40:70] = 0
    rows = [
        (key, minute, int(count))
        for (key, minute), count in np.ndenumerate(grid)
        if count
    ]
    counts_df = make_df(spark, "key bigint, minute bigint, count bigint", rows)
    shares = grid[:, :100].sum(axis=1) / grid[:, :100].sum()

    def build_features(key: int, minute: int) -> list[float]:
        history = np.pad(grid[:, :minute], [(0, 0), (12, 0)])[:, ::-1]
        means = [
            history[:, min_lag - 1 : max_lag].mean(axis=1)
            for min_lag, max_lag in ((1, 1), (2, 4), (5, 12))
        ]
        return [
            shares[key],
            *[shares[key] * mean.sum() for mean in means],
            *[mean[key] for mean in means],
        ]

    weights = np.linalg.lstsq(
        [build_features(*cell) for cell in np.ndindex(4, 100)], grid[:, :100].ravel()
    )[0]
    model = DemandModel.fit(counts_df, range(100))
    assert model.weights == pytest.approx(weights, rel=1e-6)
    for key, minute, count, forecast in values(
        model.forecast(counts_df, range(100, 120))
    ):
        assert (count, forecast) == (
            grid[key, minute],
            pytest.approx(max(weights @ build_features(key, minute), 0)),
        )


def test_delayed_clicks_get_higher_risk_scores(spark, folder):
    clicks = values(
        read_table(spark, folder, CLICKS)
        .select("seq", "event_time", "arrival_time")
        .dropna()
    )
    max_arrival_time = max(arrival_time for _, _, arrival_time in clicks)
    test_rows = [
        (seq, _seconds_to_millis(arrival_time - event_time) > 5_000)
        for seq, event_time, arrival_time in clicks
        if _seconds_to_millis(max_arrival_time - arrival_time) < 2_000 * HOUR
    ]

    actual = values(predict_delayed_clicks(spark, folder))
    assert [row[:2] for row in actual] == test_rows
    assert all(0 <= risk <= 1 for _, _, risk in actual)
    delayed_risks, on_time_risks = (
        [risk for _, is_delayed, risk in actual if is_delayed == label]
        for label in (True, False)
    )
    roc_auc = (np.sign(np.subtract.outer(delayed_risks, on_time_risks)).mean() + 1) / 2
    assert roc_auc >= 0.7


def test_next_page_model_outperforms_most_frequent_baseline(spark, folder):
    clicks = values(
        read_table(spark, folder, CLICKS)
        .select("user_id", "event_time", "seq", "url")
        .dropna()
    )
    max_event_time = max(event_time for _, event_time, _, _ in clicks)
    test_rows, train_label_counts = [], Counter()
    for (user_id, _, seq, url), (next_user_id, next_time, _, next_url) in pairwise(
        clicks
    ):
        if (
            user_id == next_user_id
            and _seconds_to_millis(max_event_time - next_time) < 2_000 * HOUR
        ):
            test_rows.append((seq, url, next_url))
        elif user_id == next_user_id:
            train_label_counts[next_url] += 1

    actual = values(predict_next_page(spark, folder))
    assert [row[:3] for row in actual] == sorted(test_rows)
    assert {predicted for *_, predicted in actual} <= train_label_counts.keys()
    [(most_frequent_url, _)] = train_label_counts.most_common(1)
    num_correct = sum(next_url == predicted for _, _, next_url, predicted in actual)
    assert num_correct >= 1.3 * sum(
        next_url == most_frequent_url for _, _, next_url in test_rows
    )


def test_crawler_is_excluded_from_page_rules_in_fit_and_predict(spark):
    human_rows = [
        (user_id, url, "/basket")
        for user_id in range(1, 41)
        for url in ("/offers", f"/ware/{user_id}")
    ]
    crawler_rows = [(0, "/offers", "/")] * 500
    model = NextPageModel.fit(
        make_df(
            spark,
            "user_id bigint, url string, next_url string",
            human_rows + crawler_rows,
        )
    )
    clicks_df = make_df(
        spark,
        "user_id bigint, url string",
        [(0, "/offers"), (1, "/offers"), (2, "/ware/new"), (99, "")],
    )
    predictions = values(model.predict(clicks_df), "user_id", "predicted_url")
    assert predictions == [(0, "/"), (1, "/basket"), (2, "/basket"), (99, "/")]


def test_held_out_clicks_do_not_leak_into_training(spark, tmp_path):
    """User 1's clicks become delayed, and stop going from / to /old, only in the held-out period."""
    train_rows = [(1, "/", 0, 0), (1, "/old", 1, 1), (2, "/", 2, 2), (2, "/old", 3, 3)]
    test_rows = [
        (1, ("/", "/new")[n % 2], 3 * HOUR + n, 3 * HOUR + n + 60) for n in range(40)
    ]
    columns = ("user_id", "url", "event_time", "arrival_time")
    rows = [*train_rows, *test_rows, (2, "/", 4 * HOUR, 4 * HOUR)]
    clicks = [
        dict(zip(columns, row, strict=True), seq=seq, partition_no=0)
        for seq, row in enumerate(rows)
    ]
    input_dir = write_tables(tmp_path, {CLICKS.name: clicks})
    assert len(set(values(predict_delayed_clicks(spark, input_dir), "risk"))) == 1
    assert set(values(predict_next_page(spark, input_dir), "predicted_url")) == {
        ("/old",)
    }


def test_models_handle_empty_training_set(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        {
            CLICKS.name: _generate_patterned_clicks()[:100],
            ORDERS.name: _generate_bursty_orders()[5:100],
        },
    )
    assert set(values(predict_delayed_clicks(spark, input_dir), "risk")) == {(0.5,)}
    assert set(values(predict_next_page(spark, input_dir), "predicted_url")) == {
        (None,)
    }
    assert values(forecast_order_counts(spark, input_dir)) == []
