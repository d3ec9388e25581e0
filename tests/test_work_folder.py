"""Jobs that share a work folder see what the earlier ones wrote there."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.operators import repair
from ledgermend.plans import store as S


def test_ingest_plan_run_and_validate_through_one_folder(spark, data_root):
    data, work = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="work-test-")
    added = commands.lineage_merge(spark, data, work_dir=work).count()
    assert added > 0
    assert commands.lineage_merge(spark, data, work_dir=work).count() == 0
    assert commands.lineage_ingest_stream(spark, data, work_dir=work).count() == 0
    rows = commands._t(spark, data).record_lineage.count()
    assert commands._t(spark, data, work).record_lineage.count() == rows + added

    planned = commands.plan_preview(spark, data, work_dir=work).count()
    items = commands.repair_plan_create(spark, data, job_id="job-w", work_dir=work)
    assert items.count() == planned > 0
    applied = commands.repair_run(spark, data, "job-w", work_dir=work).filter("state = 'APPLIED'").count()
    assert commands.job_scorecard(spark, data, "job-w", work_dir=work).collect()[0]["applied"] == applied > 0
    assert commands.plan_preview(spark, data, work_dir=work).count() == planned - applied
    assert commands.invariant_validation(spark, data, work_dir=work).count() == 1


def test_relay_goes_on_where_it_stopped(spark, data_root):
    data, work = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="relay-test-")
    sent = commands.outbox_relay(spark, data, work_dir=work).count()
    assert commands.outbox_relay(spark, data, work_dir=work).count() == sent > 0
    assert len(S.committed_children(spark, f"{work}/relay/topic")) == 1


def test_a_payment_changed_by_a_dry_run_is_noticed(spark, data_root, monkeypatch):
    data = f"{data_root}/sf0.01"
    assert all(r["unchanged"] for r in commands.dry_run_proof(spark, data).collect())

    def careless(store, job_id, header):
        changed = store.base.payments.withColumn("row_version", F.col("row_version") + 1)
        store.base = store.base.with_tables(payments=changed)
        raise repair.RepairRefused(job_id)

    monkeypatch.setattr(S, "run_job", careless)
    proof = commands.dry_run_proof(spark, data).collect()
    assert proof and not any(r["proven"] for r in proof)


def test_rollback_legs_are_appended_once(spark, data_root):
    data, work = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="rollback-test-")
    wrong = F.col("after_image.feeCents") + 1
    undone = commands.compensating_rollback(spark, data, written_fee=wrong, work_dir=work).count()
    legs = commands._t(spark, data, work).ledger_entries.filter("entry_kind = 'ROLLBACK'")
    before = commands._t(spark, data).ledger_entries.filter("entry_kind = 'ROLLBACK'").count()
    assert undone > 0 and legs.count() == before + 2 * undone
    assert commands.compensating_rollback(spark, data, written_fee=wrong, work_dir=work).count() == undone
    assert commands._t(spark, data, work).ledger_entries.filter("entry_kind = 'ROLLBACK'").count() == legs.count()
