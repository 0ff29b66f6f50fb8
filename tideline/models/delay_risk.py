"""Estimate the probability that a sender's event arrives behind the watermark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tideline.operators.joins import join_null_safe
from tideline.sources.scratch import materialize


@dataclass(frozen=True)
class DelayRiskModel:
    """Hierarchically smoothed delay rates, for example by partition and then by user.

    Each group's rate is shrunk towards the coarser estimate by adding ``prior_weight`` pseudo-observations
    at that rate, so a sender with little or no history gets approximately the rate of its partition.
    """

    overall_rate: float
    tallies: dict[str, DataFrame]
    prior_weight: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label_col: str,
        levels: Sequence[str],
        prior_weight: float = 5.0,
    ) -> DelayRiskModel:
        """Count rows and true ``label_col`` values, grouped by each column in ``levels`` (ordered coarsest first)."""
        leaf_counts = df.groupBy(*levels).agg(
            count("*").alias("_seen"), count_if(label_col).alias("_delayed")
        )
        leaf_counts = materialize(leaf_counts, "delay-tallies")
        sums = [zeroifnull(F.sum(name)).alias(name) for name in ("_seen", "_delayed")]
        total_count, delayed_count = leaf_counts.agg(*sums).first()
        level_counts = {
            level: materialize(leaf_counts.groupBy(level).agg(*sums), "delay-tallies")
            for level in levels
        }
        return cls((delayed_count + 1) / (total_count + 2), level_counts, prior_weight)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``risk`` score between 0 and 1. Rows with null or unseen values are also scored."""
        scored = df.withColumn("risk", lit(self.overall_rate))
        total_count = zeroifnull("_seen")
        delayed_count = zeroifnull("_delayed")
        smoothed_rate = (delayed_count + self.prior_weight * col("risk")) / (
            total_count + self.prior_weight
        )
        for level, counts in self.tallies.items():
            joined = join_null_safe(scored, counts, [level], "left")
            scored = joined.withColumn("risk", smoothed_rate).drop("_seen", "_delayed")
        return scored
