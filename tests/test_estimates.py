"""Tests comparing sketches and PageRank with exact results on synthetic clicks and orders, including edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.datasets import write_tables
from tests.support import make_df, values
from tideline.operators.navigation import page_rank, with_next_click
from tideline.plans.clicks import estimates
from tideline.plans.clicks.journeys import page_importance
from tideline.sources.schemas import CLICKS, ORDERS

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    """Generate test data with a cardinality too high for any sketch to store exactly."""
    rng = Random(3)

    def generate_skewed_column(value_counts: dict, make_rare_value) -> list:
        samples = [value for value, count in value_counts.items() for _ in range(count)]
        samples += [
            make_rare_value(rng.randrange(10**5, 10**6))
            for _ in range(NUM_ROWS - len(samples))
        ]
        return rng.sample(samples, NUM_ROWS)

    user_ids = generate_skewed_column(
        {None: 10_000, 1: 20_000, 2**40: 500, -5: 249}, int
    )
    urls = generate_skewed_column(
        {None: 10_000, "": 500, "/a": 3_000, "/A": 249, "/a ": 700}, "/{}".format
    )
    clicks = []
    for seq, (user_id, url) in enumerate(zip(user_ids, urls, strict=True)):
        arrival_time = seq / 500 - 60
        event_time = (
            None
            if seq % 100 == 0
            else round(arrival_time + 0.3 - rng.lognormvariate(0, 1.5), 3)
        )
        click = {"seq": seq, "user_id": user_id, "url": url, "partition_no": seq % 2}
        clicks.append({**click, "event_time": event_time, "arrival_time": arrival_time})
    clicks.append(
        {"seq": NUM_ROWS, "partition_no": 9, "event_time": 9_000, "arrival_time": 60}
    )
    orders = [
        {"seq": seq, "product_id": product_id}
        for seq, product_id in enumerate(["1000", "01000", None, "1000"])
    ]
    return {CLICKS.name: clicks, ORDERS.name: orders}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tables) -> str:
    return write_tables(tmp_path_factory.mktemp("estimates"), tables)


@pytest.fixture(scope="module")
def timed_clicks(tables) -> list[dict]:
    return [click for click in tables[CLICKS.name] if click["event_time"] is not None]


def test_distinct_users_are_within_tolerance_and_click_counts_are_exact(
    spark, folder, timed_clicks
):
    users_by_window = defaultdict(list)
    for click in timed_clicks:
        for hop in range(4):
            users_by_window[(click["event_time"] // 15 - hop) * 15].append(
                click.get("user_id")
            )
    actual = values(estimates.approx_users_per_hop_window(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (start, start + 60, len(ids)) for start, ids in users_by_window.items()
    )
    for start, _, _, estimate in actual:
        exact_count = len(set(users_by_window[start]) - {None})
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_delay_quantile_rank_error_is_within_half_a_percent(
    spark, folder, timed_clicks
):
    delays = defaultdict(list)
    for click in timed_clicks:
        delay_ms = round((click["arrival_time"] - click["event_time"]) * 1000)
        delays[click["partition_no"], click["arrival_time"] // 3600 * 3600].append(
            delay_ms
        )
    actual = values(estimates.approx_arrival_delay_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(delays)
    for partition_no, hour, count, *quantiles, max_delay in actual:
        sorted_delays = sorted(delays[partition_no, hour])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        assert quantiles == sorted(quantiles)
        for per_mille, estimate in zip((500, 950, 990), quantiles, strict=True):
            low, high = (
                sorted_delays[math.ceil((per_mille + rank_error) * count / 1000) - 1]
                for rank_error in (-5, 5)
            )
            assert low <= estimate <= high


def test_hot_keys_are_reported_at_one_percent_and_omitted_below_half_a_percent(
    spark, folder, tables
):
    rows = tables[CLICKS.name] + tables[ORDERS.name]
    actual = values(estimates.approx_hot_keys(spark, folder))
    assert [row[:2] for row in actual] == [
        *[("product_id", value) for value in ("01000", "1000")],
        *[("url", value) for value in ("", "/a", "/a ")],
        *[("user_id", value) for value in ("1", str(2**40))],
    ]
    for column, value, estimate, total in actual:
        exact_counts = Counter(
            str(row[column]) for row in rows if row.get(column) is not None
        )
        assert total == exact_counts.total()
        assert abs(estimate - exact_counts[value]) <= 0.005 * total


def _walks_to_clicks(walks: list[list[str]]) -> list[dict]:
    visits = [
        (user_id, index // 2, url)
        for user_id, walk in enumerate(walks)
        for index, url in enumerate(walk)
    ]
    return [
        {"seq": seq, "user_id": user_id, "event_time": event_time, "url": url}
        for seq, (user_id, event_time, url) in enumerate(visits)
    ]


def _compute_exact_page_rank(
    walks: list[list[str]], damping: float
) -> dict[str, float]:
    pages = sorted({url for walk in walks for url in walk})
    transitions = np.zeros((len(pages), len(pages)))
    for walk in walks:
        for url, next_url in pairwise(walk):
            transitions[pages.index(next_url), pages.index(url)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport_probs = np.full(len(pages), (1 - damping) / len(pages))
    scores = np.linalg.solve(
        np.eye(len(pages)) - damping * transitions / transitions.sum(axis=0),
        teleport_probs,
    )
    return dict(zip(pages, scores, strict=True))


def test_page_importance_matches_exact_page_rank(spark, tmp_path):
    rng = Random(8)
    walks = [rng.choices(["/", "/", "/", "/a", "/A", "", "/b"], k=30) for _ in range(4)]
    walks += [["/only"], ["/", "/dead-end"], ["/a", "/trap", "/trap", "/trap"]]
    invalid_clicks = [
        {"seq": -1, "user_id": None, "event_time": 1, "url": "/no-user"},
        {"seq": -2, "user_id": 0, "event_time": None, "url": "/no-time"},
        {"seq": -3, "user_id": 0, "event_time": 1, "url": None},
    ]
    input_dir = write_tables(
        tmp_path, {CLICKS.name: invalid_clicks + _walks_to_clicks(walks)[::-1]}
    )
    assert dict(values(page_importance(spark, input_dir))) == pytest.approx(
        _compute_exact_page_rank(walks, 0.85), rel=1e-7
    )


def test_page_rank_handles_salted_links_and_closed_cycle(spark):
    walks = [
        *[["/hub", f"/{page_no}"] for page_no in range(9)],
        ["/0", "/ping", "/pong", "/ping", "/pong"],
    ]
    transitions_df = with_next_click(
        make_df(spark, CLICKS.schema, _walks_to_clicks(walks))
    )
    scores = dict(values(page_rank(transitions_df, damping=0.3, links_per_lane=2)))
    assert scores == pytest.approx(_compute_exact_page_rank(walks, 0.3), rel=1e-7)
