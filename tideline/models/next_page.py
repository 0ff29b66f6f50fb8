"""Predict the next page a user will visit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    sqrt,
    struct,
    substring_index,
    when,
)

from tideline.sources.scratch import materialize

# The rules suit most users, so the fallback must beat them by more than this many correct predictions.
_FALLBACK_PRIOR_WEIGHT = 10


def _with_section(df: DataFrame) -> DataFrame:
    """Add ``section``, the first segment of the URL path: ``/ware`` for ``/ware/1000?ref=mail``."""
    return df.withColumn(
        "section", substring_index(substring_index("url", "/", 2), "?", 1)
    )


def _top_next_url(weight_col: str) -> Column:
    return min_by("next_url", struct(-col(weight_col), "next_url"))


def _with_prediction(
    clicks: DataFrame, rules: dict[str, DataFrame], fallback_url: str | None
) -> DataFrame:
    """Add ``predicted_url`` from the first of ``rules`` that matches the click, or ``fallback_url`` if none does."""
    matched = _with_section(clicks)
    for context_col, targets in rules.items():
        matched = matched.join(targets, context_col, "left")
    prediction = coalesce(
        *[f"_after_{context_col}" for context_col in rules], lit(fallback_url)
    )
    return matched.select(*clicks.columns, prediction.alias("predicted_url"))


@dataclass(frozen=True)
class NextPageModel:
    """A first-order Markov model that backs off to the page's section, then to the most frequent next URL.

    A crawler can account for a third of all transitions without following typical navigation patterns. To limit
    its influence, each user's count of a transition is dampened to its square root. ``strays`` holds the outlier
    users for whom the rules clearly underperformed the most frequent next URL (``commonest``); they always get
    that URL as their prediction.
    """

    rules: dict[str, DataFrame]
    commonest: str | None
    strays: DataFrame

    @classmethod
    def fit(cls, transitions: DataFrame, min_votes: int = 10) -> NextPageModel:
        """Fit on rows of ``user_id``, ``url`` and ``next_url``. A rule's target needs at least ``min_votes``."""
        user_counts = materialize(
            transitions.groupBy("user_id", "url", "next_url").agg(
                count("*").alias("moves")
            ),
            "habits",
        )
        sums = [F.sum(name).alias(name) for name in ("moves", "votes")]
        weighted = user_counts.withColumn("votes", F.round(sqrt("moves")).cast("long"))
        pair_counts = _with_section(
            materialize(weighted.groupBy("url", "next_url").agg(*sums), "page-pairs")
        )

        def build_rules(context_col: str) -> DataFrame:
            supported = (
                pair_counts.groupBy(context_col, "next_url")
                .agg(*sums)
                .filter(col("votes") >= min_votes)
            )
            top_targets = supported.groupBy(context_col).agg(
                _top_next_url("votes").alias(f"_after_{context_col}")
            )
            return materialize(top_targets, "page-rules")

        rules = {
            context_col: build_rules(context_col) for context_col in ("url", "section")
        }
        fallback_url = (
            pair_counts.groupBy("next_url")
            .agg(*sums)
            .agg(_top_next_url("moves"))
            .first()[0]
        )

        disagreements = _with_prediction(user_counts, rules, fallback_url).filter(
            col("predicted_url") != fallback_url
        )
        rule_hits, fallback_hits = (
            F.sum(when(col("next_url") == prediction, col("moves")).otherwise(0))
            for prediction in (col("predicted_url"), fallback_url)
        )
        is_outlier = fallback_hits > rule_hits + _FALLBACK_PRIOR_WEIGHT
        outlier_users = (
            disagreements.groupBy("user_id")
            .agg(is_outlier.alias("_is_stray"))
            .filter("_is_stray")
        )
        return cls(rules, fallback_url, materialize(outlier_users, "strays"))

    def predict(self, clicks: DataFrame) -> DataFrame:
        """Add ``predicted_url`` from ``user_id`` and ``url``. It is null only if the model learned no targets."""
        predicted = _with_prediction(clicks, self.rules, self.commonest).join(
            self.strays, "user_id", "left"
        )
        prediction = when(col("_is_stray"), self.commonest).otherwise(
            col("predicted_url")
        )
        return predicted.select(*clicks.columns, prediction.alias("predicted_url"))
