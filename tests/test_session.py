"""Defaults never override explicit session settings, and streaming jobs leave the session config unchanged."""

from __future__ import annotations

import json

from tideline.jobs.shop_streams import final_counts
from tideline.sources.datasets import read_stream
from tideline.sources.schemas import ORDERS

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"


def test_job_defaults_apply_only_to_unset_configs_and_do_not_leak_into_session(
    spark, awkward_dir, tmp_path
):
    session = spark.newSession()
    session.conf.unset(PROVIDER)
    session.conf.set(PARTITIONS, "2")
    final_counts(read_stream(session, awkward_dir, ORDERS), str(tmp_path)).run()

    checkpoint_conf = json.loads(
        (tmp_path / "checkpoint/offsets/0").read_text().splitlines()[1]
    )["conf"]
    assert checkpoint_conf[PROVIDER].endswith("RocksDBStateStoreProvider")
    assert checkpoint_conf[PARTITIONS] == "2"
    assert (session.conf.get(PROVIDER, None), session.conf.get(PARTITIONS)) == (
        None,
        "2",
    )
