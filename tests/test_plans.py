"""Physical plans of the batch jobs: no Python evaluation, no unpartitioned window, pushed filters."""

from __future__ import annotations

import pytest

from ledgermend import commands

# Jobs whose whole plan must stay in the JVM.
JVM_ONLY = ("invalid_payments", "unbalanced_ledgers", "duplicate_lineage", "duplicate_keys", "constraint_violations",
            "orphan_references", "invariant_validation", "discover_affected", "plan_preview", "reprice",
            "plan_item_keys", "plan_head", "plan_fingerprint", "merchant_refund_due", "config_version_impact",
            "lineage_merge", "lineage_backfill", "envelope_decode", "outbox_publish", "detect_conflicts",
            "apply_repair", "repair_postings", "repair_postcondition", "item_outcomes", "job_status",
            "partition_progress", "abandoned_claims", "latency_impact", "job_scorecard", "fee_assess")

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas",
                "PythonUDF")


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def test_an_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    frame = spark.range(4).withColumn("r", F.row_number().over(Window.orderBy("id")))
    lines = [line for line in _plan(frame).splitlines() if "Window [" in line]
    assert lines and all(len(_bracket_groups(line.split("Window ", 1)[1])) == 2 for line in lines)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_batch_plan_stays_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(commands, name)(spark, f"{data_root}/sf0.001"))
    assert not [node for node in PYTHON_NODES if node in plan]
    for line in plan.splitlines():
        if "Window [" in line:
            # "Window [exprs], [partition keys], [order]"; the key list is left out when empty.
            assert len(_bracket_groups(line.split("Window ", 1)[1])) == 3, line


def test_discovery_pushes_the_config_filter_and_prunes_columns(spark, data_root):
    frame = commands.discover_affected(spark, f"{data_root}/sf0.001")
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(config_version,bad-fees-v2)" in plan
    assert "ReadSchema: struct<record_id:string,code_version:string,config_version:string>" in plan
