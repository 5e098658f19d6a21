"""Physical plans: no Python in the event job, no cartesian joins, pruned scans."""

from __future__ import annotations

import os

from ledgerline.operators.messages import keyed_json_messages
from ledgerline.plans.client_events import client_events
from ledgerline.sources.tables import read_bank_sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_job_plan(spark, data_dir):
    events = client_events(read_bank_sources(spark, os.path.join(data_dir, "sf0.001")))
    plan = _plan(keyed_json_messages(events))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    # Only the transaction columns the sections use are read.
    scans = [line for line in plan.splitlines() if "bank_transactions" in line and "ReadSchema" in line]
    assert scans
    for scan in scans:
        assert "fulldatewithtime" not in scan and "loaded_at" not in scan and "column_a" not in scan


def test_hot_accounts_are_split(spark, data_dir):
    """With low limits for what counts as skewed, AQE splits the clearing account's partition of the join."""
    from ledgerline.operators.joins import join_account_transactions, join_clients_accounts
    from ledgerline.operators.sections import account_sections, client_sections, transaction_sections

    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.files.maxPartitionBytes": "256k",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        sources = read_bank_sources(spark, os.path.join(data_dir, "sf0.01"))
        held = join_clients_accounts(client_sections(sources.clients), account_sections(sources.accounts))
        rows = join_account_transactions(held, transaction_sections(sources.transactions.repartition(12)))
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
