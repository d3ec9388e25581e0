"""Planning and applying repairs: refusals, conflicts, rollbacks, follow-ups, resume and reruns."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermend.operators import checks, repair
from ledgermend.plans import planning
from ledgermend.plans import store as S

AS_OF = dt.datetime(2026, 7, 2, tzinfo=dt.timezone.utc)


def _store(spark, data_root, folder="sf0.001"):
    return S.RepairStore(spark, f"{data_root}/{folder}", tempfile.mkdtemp(prefix="repair-test-"))


def test_plan_persists_and_refuses_overwrite(spark, data_root):
    store = _store(spark, data_root)
    items = S.create_plan(store, "job-a", "bad-fees-v2", 290, 32)
    preview = planning.plan_preview(store.payments(), store.lineage())
    assert items.count() == preview.count() > 0
    header = store.jobs().filter(F.col("job_id") == "job-a").collect()[0]
    assert (header["status"], header["affected_count"]) == ("PLANNED", items.count())
    assert header["plan_fingerprint"] == planning.fingerprint_of(items, by=()).collect()[0]["fingerprint"]
    created = store.audit().filter((F.col("job_id") == "job-a") & (F.col("action") == "PLAN_CREATED")).count()
    assert created == 1
    with pytest.raises(repair.RepairRefused):
        S.create_plan(store, "job-a", "bad-fees-v2", 290, 32)


def test_dry_run_and_unknown_jobs_are_refused(spark, data_root):
    store = _store(spark, data_root)
    S.create_plan(store, "job-dry", "bad-fees-v2", 290, 32, dry_run=True)
    before = store.payments().agg(F.sum("row_version")).collect()[0][0]
    with pytest.raises(repair.RepairRefused, match="dry run"):
        S.run_job(store, "job-dry")
    with pytest.raises(repair.RepairRefused, match="unknown"):
        S.run_job(store, "no-such-job")
    assert store.payments().agg(F.sum("row_version")).collect()[0][0] == before
    assert store.attempt_dirs() == []


def test_fingerprint_ignores_order_and_catches_a_cent(spark, data_root):
    store = _store(spark, data_root)
    items = planning.plan_items(store.payments(), store.lineage(), "bad-fees-v2", 290, 32, "job-f")
    a = planning.fingerprint_of(items, by=()).collect()[0]["fingerprint"]
    b = planning.fingerprint_of(items.repartition(7).orderBy(F.rand(3)), by=()).collect()[0]["fingerprint"]
    first = items.orderBy("payment_id").limit(1).collect()[0]["payment_id"]
    edited = items.withColumn("after_image", F.when(
        F.col("payment_id") == first, F.col("after_image").withField("feeCents", F.col("after_image.feeCents") + 1))
        .otherwise(F.col("after_image")))
    c = planning.fingerprint_of(edited, by=()).collect()[0]["fingerprint"]
    assert a == b != c
    header = {"job_id": "job-f", "plan_fingerprint": a}
    with pytest.raises(repair.RepairRefused, match="changed"):
        S.verify_fingerprint(header, edited)


def test_conflict_rollback_followup_and_rerun(spark, data_root):
    store = _store(spark, data_root)
    items = S.create_plan(store, "job-r", "bad-fees-v2", 290, 32)
    ids = [r["payment_id"] for r in items.orderBy("payment_id").limit(2).collect()]
    moved, forced = ids
    # A concurrent writer bumps one payment's version after planning.
    store.base = store.base.with_tables(payments=store.base.payments.withColumn(
        "row_version", F.when(F.col("payment_id") == moved, F.col("row_version") + 1).otherwise(F.col("row_version"))))
    bad_fee = F.when(F.col("payment_id") == forced, F.col("after_image.feeCents") + 1) \
        .otherwise(F.col("after_image.feeCents"))
    run = S.run_job(store, "job-r", "w1", as_of=AS_OF, written_fee=bad_fee)
    n = items.count()
    assert run.counts == {"APPLIED": n - 2, "CONFLICT": 1, "ROLLED_BACK": 1}
    outcome = {r["payment_id"]: r for r in run.outcomes.collect()}
    assert outcome[moved]["error"] == "row version changed"
    assert outcome[forced]["error"] == "postcondition failed"
    t = store.tables()
    restored = repair.restoration_check(t.repair_items, t.payments).filter(F.col("job_id") == "job-r").collect()
    assert [(r["payment_id"], r["restored"]) for r in restored] == [(forced, True)]
    legs = t.ledger_entries.filter((F.col("payment_id") == forced) & (F.col("repair_job_id") == "job-r"))
    assert legs.count() == 4 and legs.agg(F.sum("amount_cents")).collect()[0][0] == 0
    plan_row = items.filter(F.col("payment_id") == forced).collect()[0]
    now = t.payments.filter(F.col("payment_id") == forced).collect()[0]
    assert now["row_version"] == plan_row["expected_row_version"] + 2
    audit = t.audit_log.filter(F.col("job_id") == "job-r").groupBy("action").count().collect()
    assert {r["action"]: r["count"] for r in audit} == {
        "PLAN_CREATED": 1, "JOB_STARTED": 1, "ITEM_APPLIED": n - 2, "CONCURRENT_WRITE_CONFLICT": 1,
        "AUTOMATIC_ROLLBACK": 1, "JOB_COMPLETED_WITH_CONFLICTS": 1}

    # A rerun finds nothing to do and changes nothing.
    again = S.run_job(store, "job-r", "w2", as_of=AS_OF)
    assert again.outcomes.count() == 0
    assert checks.unbalanced_ledgers(store.ledger()).join(items.select("payment_id"), "payment_id").count() == \
        checks.unbalanced_ledgers(store.base.ledger_entries).join(items.select("payment_id"), "payment_id").count()

    # The follow-up plans the conflicted and rolled-back payments again, with fresh images.
    follow = S.create_plan(store, "job-r2", "bad-fees-v2", 290, 32)
    planned = {r["payment_id"]: r for r in follow.collect()}
    assert set(planned) == {moved, forced}
    assert planned[forced]["expected_row_version"] == now["row_version"]


def test_resume_releases_claims_and_matches_an_uninterrupted_run(spark, data_root, monkeypatch):
    clean = _store(spark, data_root, "sf0.01")
    job = repair.running_job_id(clean.base.repair_jobs)
    unfinished = clean.items().filter((F.col("job_id") == job) & F.col("state").isin("PENDING", "APPLYING")).count()
    uninterrupted = S.run_job(clean, job, "w", as_of=AS_OF, resume=True)
    assert uninterrupted.claims_reset > 0
    assert uninterrupted.outcomes.count() == unfinished

    stopped = _store(spark, data_root, "sf0.01")
    real = repair.written_payments
    calls = {"n": 0}

    def stop_once(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("executor lost")
        return real(*args, **kwargs)

    monkeypatch.setattr(repair, "written_payments", stop_once)
    with pytest.raises(RuntimeError):
        S.run_job(stopped, job, "w", as_of=AS_OF, resume=True)
    assert stopped.attempt_dirs() == []
    resumed = S.run_job(stopped, job, "w", as_of=AS_OF, resume=True)
    cols = ["payment_id", "state", "fee_cents", "row_version"]
    assert sorted(map(tuple, resumed.outcomes.select(*cols).collect())) == \
        sorted(map(tuple, uninterrupted.outcomes.select(*cols).collect()))
    recovery = stopped.audit().filter((F.col("job_id") == job) & (F.col("action") == "CRASH_RECOVERY")).collect()
    assert len(recovery) == 1 and '"claimsReset":' in recovery[0]["details"]
    assert S.run_job(stopped, job, "w", as_of=AS_OF, resume=True).outcomes.count() == 0
    assert S.unfinished_count(stopped, job) == 0


def test_run_report_sums_the_runs_and_checks_the_result(spark, data_root):
    """The report's totals come from its three runs, and its checks from the tables they leave."""
    import json

    from ledgermend import commands

    work = tempfile.mkdtemp(prefix="report-test-")
    report = commands.run_report(spark, f"{data_root}/sf0.01", work_dir=work).collect()[0]
    runs = json.loads(report["runs"])
    assert [r["run"] for r in runs] == ["first", "resumed", "followup"]
    assert report["applied"] == sum(r["applied"] for r in runs)
    assert report["conflicts"] == sum(r["conflicts"] for r in runs)
    store = S.RepairStore(spark, f"{data_root}/sf0.01", work)
    t = store.tables()
    assert report["account_mismatches"] == checks.account_balance_mismatches(t.payments, t.ledger_entries).count()
    assert report["passed"] == (report["invariants_valid"] and report["duplicate_applies"] == 0)


def test_the_planned_net_amount_is_written_and_checked(spark, data_root):
    """An item whose image does not add up, as the test makes one, is written as planned and then rolled back."""
    store = _store(spark, data_root, "sf0.01")
    job = repair.running_job_id(store.base.repair_jobs)
    evaluated = repair.evaluate_items(repair.pending_of(store.base.repair_items, job), store.payments(), store.ledger(), job)
    chosen = evaluated.filter("state = 'APPLIED'").orderBy("payment_id").first()
    image, one = F.col("after_image"), F.col("payment_id") == chosen.payment_id
    net = chosen.after_image.merchantNetCents + 7
    items = store.base.repair_items.withColumn("after_image", F.when(one, image.withField(
        "merchantNetCents", F.lit(net).cast("long"))).otherwise(image))
    evaluated = repair.evaluate_items(repair.pending_of(items, job), store.payments(), store.ledger(), job)
    written = repair.written_payments(store.payments(), evaluated, F.current_timestamp(), honour_postcondition=False)
    assert [r.merchant_net_cents for r in written.filter(one).collect()] == [net]
    assert [r.state for r in evaluated.filter(one).collect()] == ["ROLLED_BACK"]
