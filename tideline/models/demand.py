"""Forecast each key's count one minute ahead.

Inputs are sparse tables of ``key``, ``minute`` (minutes since the epoch) and ``count``, in which a
missing minute has a count of 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, greatest, lit, sequence

from tideline.sources.scratch import materialize

# Lookback windows as inclusive (min_lag, max_lag) ranges, in minutes.
_LOOKBACKS = ((1, 1), (2, 4), (5, 12))
_MAX_LOOKBACK = _LOOKBACKS[-1][1]
_KEY_MEAN_COLUMNS = [f"own_{max_lag}" for _, max_lag in _LOOKBACKS]
_GLOBAL_MEAN_COLUMNS = [f"shop_{max_lag}" for _, max_lag in _LOOKBACKS]

# Each feature is the product of a per-key factor and a global factor shared by all keys in that minute.
_FEATURES = [
    ("share", "1"),
    *[("share", name) for name in _GLOBAL_MEAN_COLUMNS],
    *[(name, "1") for name in _KEY_MEAN_COLUMNS],
]
_LABEL = ("count", "1")


def _filter_minute_range(
    counts: DataFrame, minutes: range, lookback: int = 0
) -> DataFrame:
    return counts.filter(
        col("minute").between(minutes.start - lookback, minutes.stop - 1)
    )


def _compute_lookback_means(
    counts: DataFrame, keys: list[str], output_cols: list[str], minutes: range
) -> DataFrame:
    """Return the ``count`` and one mean per lookback window for each of ``minutes`` that has recent activity."""
    lagged = _filter_minute_range(counts, minutes, _MAX_LOOKBACK).withColumn(
        "age", explode(sequence(lit(0), lit(_MAX_LOOKBACK)))
    )
    means = [
        expr(
            f"sum(if(age BETWEEN {min_lag} AND {max_lag}, count, 0)) / {max_lag - min_lag + 1}"
        ).alias(name)
        for name, (min_lag, max_lag) in zip(
            ["count", *output_cols], [(0, 0), *_LOOKBACKS], strict=True
        )
    ]
    return (
        _filter_minute_range(lagged.withColumn("minute", expr("minute + age")), minutes)
        .groupBy(*keys, "minute")
        .agg(*means)
    )


def _compute_key_means(counts: DataFrame, minutes: range) -> DataFrame:
    """Compute the lookback means for each key.

    Repartitioning before the explode shuffles each count only once. Hot keys do not cause skew, because
    every key has at most one row per minute.
    """
    return _compute_lookback_means(
        counts.repartition("key"), ["key"], _KEY_MEAN_COLUMNS, minutes
    )


def _compute_global_means(counts: DataFrame, minutes: range) -> DataFrame:
    totals = counts.groupBy("minute").agg(F.sum("count").alias("count"))
    return _compute_lookback_means(totals, [], _GLOBAL_MEAN_COLUMNS, minutes).drop(
        "count"
    )


def _solve_least_squares(product_sums: Sequence[float]) -> list[float]:
    """Solve the normal equations from the summed pairwise products of the features and label.

    Uninformative features get a weight of 0.
    """
    upper = np.triu_indices(len(_FEATURES) + 1)
    gram = np.zeros((len(_FEATURES) + 1,) * 2)
    gram[upper] = gram.T[upper] = product_sums
    norms = np.sqrt(gram.diagonal()[:-1])
    norms[norms == 0] = 1
    scaled_weights = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms), gram[:-1, -1] / norms, rcond=1e-10
    )[0]
    return (scaled_weights / norms).tolist()


@dataclass(frozen=True)
class DemandModel:
    """A linear demand model whose weights are shared by all keys.

    The features are the key's historical ``share`` of all counts, that share times recent global traffic
    (to capture shop-wide spikes), and the key's own recent counts (to capture product-specific spikes).
    """

    shares: DataFrame
    weights: list[float]

    @classmethod
    def fit(cls, counts: DataFrame, minutes: range) -> DemandModel:
        """Fit by least squares over all keys and ``minutes``, without building the dense key-by-minute grid.

        The fit needs only sums of products. A key with no count in a minute or its lookback contributes
        only to ``share * share``, whose sum over all keys is the same in every minute.
        """
        training = _filter_minute_range(counts, minutes)
        totals = materialize(
            training.groupBy("key").agg(F.sum("count").alias("count")), "key-totals"
        )
        total, sum_squared_shares = totals.selectExpr(
            "sum(count)", "sum(pow(count, 2)) / pow(sum(count), 2)"
        ).first()
        shares = totals.select("key", (col("count") / total).alias("share"))
        if total is None:
            return cls(shares, [0.0] * len(_FEATURES))

        key_features = _compute_key_means(training, minutes).join(shares, "key")
        factor_pairs = combinations_with_replacement(
            ["share", *_KEY_MEAN_COLUMNS, "count"], 2
        )
        by_minute = key_features.groupBy("minute").agg(
            *[expr(f"sum({a} * {b}) AS {a}_{b}") for a, b in factor_pairs]
        )
        moments = by_minute.withColumn("share_share", lit(sum_squared_shares)).join(
            _compute_global_means(training, minutes), "minute"
        )
        term_pairs = combinations_with_replacement([*_FEATURES, _LABEL], 2)
        product_sums = moments.selectExpr(
            *[f"sum({a}_{b} * {x} * {y})" for (a, x), (b, y) in term_pairs]
        ).first()
        # Minutes without recent traffic have no row and contribute only to the first sum.
        return cls(
            shares,
            _solve_least_squares(
                [sum_squared_shares * len(minutes), *product_sums[1:]]
            ),
        )

    def forecast(self, counts: DataFrame, minutes: range) -> DataFrame:
        """Return the actual ``count`` and the ``forecast`` for every known key in each of ``minutes``.

        Each forecast uses only earlier minutes.
        """
        grid = self.shares.withColumn(
            "minute", explode(lit(np.array(minutes, dtype=np.int64)))
        )
        key_means = _compute_key_means(counts, minutes)
        # Small enough to broadcast: at most one row per requested minute.
        global_means = broadcast(_compute_global_means(counts, minutes))
        features = grid.join(key_means, ["key", "minute"], "left").join(
            global_means, "minute", "left"
        )
        terms = [
            weight * expr(f"{a} * {x}")
            for weight, (a, x) in zip(self.weights, _FEATURES, strict=True)
        ]
        return features.fillna(
            0, ["count", *_KEY_MEAN_COLUMNS, *_GLOBAL_MEAN_COLUMNS]
        ).select(
            "key",
            "minute",
            col("count").cast("long"),
            greatest(sum(terms), lit(0.0)).alias("forecast"),
        )
