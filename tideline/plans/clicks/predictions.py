"""Train click models on earlier clicks and score a holdout set of the last two hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from tideline.functions.times import timestamp_literal, subtract_duration, add_duration
from tideline.models.delay_risk import DelayRiskModel
from tideline.models.next_page import NextPageModel
from tideline.operators.filters import filter_not_null
from tideline.operators.navigation import with_next_click
from tideline.sources.datasets import read_table
from tideline.sources.schemas import CLICKS
from tideline.sources.scratch import materialize

_HOLDOUT_DURATION = "2 hours"


def _get_training_cutoff(df: DataFrame, time_col: str) -> Column:
    return subtract_duration(
        timestamp_literal(df.agg(unix_millis(F.max(time_col))).first()[0]),
        _HOLDOUT_DURATION,
    )


def predict_delayed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holdout click's delay label and the risk predicted from its partition and user history.

    A click is delayed if its arrival latency exceeds the watermark delay.
    """
    clicks = filter_not_null(read_table(spark, data_dir, CLICKS), "event_time")
    labelled = clicks.withColumn(
        "is_delayed", col("arrival_time") > add_duration("event_time", CLICKS.delay)
    )
    is_test = col("arrival_time") > _get_training_cutoff(clicks, "arrival_time")
    model = DelayRiskModel.fit(
        labelled.filter(~is_test), "is_delayed", ["partition_no", "user_id"]
    )
    return model.score(labelled.filter(is_test)).select("seq", "is_delayed", "risk")


def predict_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted next URL for each page transition in the holdout set."""
    clicks_with_next = materialize(
        with_next_click(read_table(spark, data_dir, CLICKS)), "steps"
    )
    transitions = filter_not_null(clicks_with_next, "next_url")
    is_test = col("next_time") > _get_training_cutoff(clicks_with_next, "event_time")
    model = NextPageModel.fit(transitions.filter(~is_test))
    return model.predict(transitions.filter(is_test)).select(
        "seq", "url", "next_url", "predicted_url"
    )
