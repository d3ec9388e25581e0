"""Every query with a SQL statement of what it returns, compared with DuckDB over the same tables.

Runs on sf0.01 and on the small damaged copy (nulls, repeated rows, repeated keys), so an
empty result cannot pass by accident: each check below first asserts the oracle is non-empty
where the damage guarantees rows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.operators import balances, checks, jobs, lifecycle, lineage, outbox, repair, reports, timelines
from ledgermend.plans import comparison, planning, reversal
from ledgermend.streaming import fee_watch, running

from comparing import duck, rows_of

STAMP = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)

CASES = {
    "invalid_payments": (commands.invalid_payments, checks.INVALID_PAYMENTS_SQL),
    "unbalanced_ledgers": (commands.unbalanced_ledgers, checks.UNBALANCED_LEDGERS_SQL),
    "duplicate_lineage": (commands.duplicate_lineage, checks.DUPLICATE_LINEAGE_SQL),
    "duplicate_keys": (commands.duplicate_keys, checks.DUPLICATE_KEYS_SQL),
    "orphan_references": (commands.orphan_references, checks.ORPHAN_REFERENCES_SQL),
    "constraint_violations": (commands.constraint_violations, checks.CONSTRAINT_VIOLATIONS_SQL),
    "invariant_validation": (commands.invariant_validation, checks.INVARIANT_VALIDATION_SQL),
    "remaining_wrong_fees": (commands.remaining_wrong_fees, checks.REMAINING_WRONG_FEES_SQL),
    "lineage_by_version": (commands.lineage_by_version, lineage.LINEAGE_BY_VERSION_SQL),
    "discover_affected": (commands.discover_affected, lineage.DISCOVER_AFFECTED_SQL),
    "affected_discovery_export": (commands.affected_discovery_export, lineage.DISCOVER_AFFECTED_SQL),
    "lineage_gap_events": (commands.lineage_gap_events, lineage.LINEAGE_GAP_EVENTS_SQL),
    "lineage_reconciliation": (commands.lineage_reconciliation, lineage.LINEAGE_RECONCILIATION_SQL),
    "config_version_impact": (commands.config_version_impact, lineage.CONFIG_VERSION_IMPACT_SQL),
    "outbox_pending": (commands.outbox_pending, outbox.OUTBOX_PENDING_SQL),
    "plan_preview": (commands.plan_preview, planning.PLAN_PREVIEW_SQL),
    "item_state_counts": (commands.item_state_counts, jobs.ITEM_STATE_COUNTS_SQL),
    "unfinished_items": (commands.unfinished_items, jobs.UNFINISHED_ITEMS_SQL),
    "job_status": (commands.job_status, jobs.JOB_STATUS_SQL),
    "partition_progress": (commands.partition_progress, jobs.PARTITION_PROGRESS_SQL),
    "abandoned_claims": (commands.abandoned_claims, jobs.ABANDONED_CLAIMS_SQL),
    "duplicate_applies": (commands.duplicate_applies, jobs.DUPLICATE_APPLIES_SQL),
    "retry_total": (commands.retry_total, jobs.RETRY_TOTAL_SQL),
    "dry_run_proof": (commands.dry_run_proof, jobs.DRY_RUN_PROOF_SQL),
    "job_scorecard": (commands.job_scorecard, jobs.JOB_SCORECARD_SQL),
    "restoration_check": (commands.restoration_check, repair.RESTORATION_CHECK_SQL),
    "merchant_refund_due": (commands.merchant_refund_due, reports.MERCHANT_REFUND_DUE_SQL),
    "fee_formula_drift": (commands.fee_formula_drift, reports.FEE_FORMULA_DRIFT_SQL),
    "ledger_account_totals": (commands.ledger_account_totals, reports.LEDGER_ACCOUNT_TOTALS_SQL),
    "account_balance_mismatches": (commands.account_balance_mismatches, checks.ACCOUNT_BALANCE_MISMATCHES_SQL),
    "latency_impact": (commands.latency_impact, reports.LATENCY_IMPACT_SQL),
    "lineage_backfill": (commands.lineage_backfill, lineage.LINEAGE_BACKFILL_SQL),
    "reprice": (commands.reprice, planning.REPRICE_SQL),
    "plan_item_keys": (commands.plan_item_keys, planning.PLAN_ITEM_KEYS_SQL),
    "plan_head": (commands.plan_head, planning.PLAN_HEAD_SQL),
    "repair_plan_create": (commands.repair_plan_create, planning.REPAIR_PLAN_CREATE_SQL),
    "runnable_items": (commands.runnable_items, repair.RUNNABLE_ITEMS_SQL),
    "detect_conflicts": (commands.detect_conflicts, repair.DETECT_CONFLICTS_SQL),
    "repair_postings": (commands.repair_postings, repair.REPAIR_POSTINGS_SQL),
    "repair_postcondition": (commands.repair_postcondition, repair.REPAIR_POSTCONDITION_SQL),
    "compensating_rollback": (commands.compensating_rollback, repair.COMPENSATING_ROLLBACK_SQL),
    "item_outcomes": (commands.item_outcomes, repair.ITEM_OUTCOMES_SQL),
    "repair_run": (commands.repair_run, repair.REPAIR_RUN_SQL),
    "repair_resume": (commands.repair_resume, repair.REPAIR_RESUME_SQL),
    "authorize": (commands.authorize, lifecycle.AUTHORIZE_SQL),
    "capture_direct": (commands.capture_direct, lifecycle.CAPTURE_DIRECT_SQL),
    "capture_authorized": (commands.capture_authorized, lifecycle.CAPTURE_AUTHORIZED_SQL),
    "merchant_statement": (commands.merchant_statement, balances.MERCHANT_STATEMENT_SQL),
    "stale_event_fees": (commands.stale_event_fees, balances.STALE_EVENT_FEES_SQL),
    "fee_correction_events": (commands.fee_correction_events, balances.FEE_CORRECTION_EVENTS_SQL),
    "ledger_backfill": (commands.ledger_backfill, balances.LEDGER_BACKFILL_SQL),
    "plan_diff": (commands.plan_diff, comparison.PLAN_DIFF_SQL),
    "fee_watch_stream": (commands.fee_watch_stream, fee_watch.FEE_WATCH_SQL),
    "repair_reversal": (commands.repair_reversal, reversal.REPAIR_REVERSAL_SQL),
    "change_topic_gaps": (commands.change_topic_gaps, timelines.CHANGE_TOPIC_GAPS_SQL),
    "config_in_force": (commands.config_in_force, timelines.CONFIG_IN_FORCE_SQL),
    "refund_bursts": (commands.refund_bursts, timelines.REFUND_BURSTS_SQL),
    "ledger_balances_incremental": (commands.ledger_balances_incremental, running.LEDGER_BALANCES_SQL),
    "undelivered_events_stream": (commands.undelivered_events_stream, running.UNDELIVERED_EVENTS_SQL),
    "stale_authorizations_stream": (commands.stale_authorizations_stream, running.STALE_AUTHORIZATIONS_SQL),
}

# Queries the damaged copy must give rows for, so that an empty answer cannot pass.
NON_EMPTY = ("invalid_payments", "unbalanced_ledgers", "duplicate_lineage", "duplicate_keys", "orphan_references",
             "constraint_violations", "plan_preview", "abandoned_claims", "lineage_gap_events", "repair_run",
             "repair_resume", "account_balance_mismatches", "merchant_statement",
             "ledger_backfill", "fee_watch_stream", "repair_reversal", "change_topic_gaps", "config_in_force",
             "refund_bursts", "ledger_balances_incremental", "undelivered_events_stream", "stale_authorizations_stream")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_oracle(spark, data_root, folder, name):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    expected = duck(path).execute(sql).df()
    got = job(spark, path)
    if name == "lineage_backfill":
        got = got.drop("observed_at")
    assert list(got.columns) == list(expected.columns)
    if name in NON_EMPTY:
        assert len(expected) > 0
    assert rows_of(got) == rows_of(expected)


# Jobs whose SQL leaves out a column set by the run's clock; the clock column is checked apart.
CLOCKED = {
    "envelope_decode": (commands.envelope_decode, lineage.ENVELOPE_DECODE_SQL, None),
    "lineage_merge": (lambda spark, path: lineage.lineage_merge(
        commands._t(spark, path).cdc_records, commands._t(spark, path).record_lineage, F.lit(STAMP)),
        lineage.LINEAGE_MERGE_SQL, "observed_at"),
    "apply_repair": (lambda spark, path: commands.apply_repair(spark, path, as_of=F.lit(STAMP)),
                     repair.APPLY_REPAIR_SQL, "updated_at"),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CLOCKED))
def test_clocked_query_matches_oracle(spark, data_root, folder, name):
    job, sql, clock = CLOCKED[name]
    path = f"{data_root}/{folder}"
    expected = duck(path).execute(sql).df()
    got = job(spark, path)
    if clock is not None:
        if name == "apply_repair":
            # Exactly the rows whose version the correction bumped carry the run's clock.
            bumped = duck(path).execute(
                f"SELECT count(*) FROM ({sql}) a JOIN (SELECT DISTINCT payment_id, row_version FROM payments) p "
                "USING (payment_id) WHERE a.row_version <> p.row_version").fetchone()[0]
            assert bumped > 0
            assert got.filter(F.col(clock) == F.lit(STAMP)).count() == bumped
        else:
            assert got.filter(F.col(clock) != F.lit(STAMP)).count() == 0
        got = got.drop(clock)
    assert list(got.columns) == list(expected.columns)
    assert len(expected) > 0
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_followup_plan_matches_oracle(spark, data_root, folder):
    """The follow-up plan after a resume; only the largest tables leave payments still wrong."""
    from ledgermend.plans import store

    path = f"{data_root}/{folder}"
    expected = duck(path).execute(store.FOLLOWUP_PLAN_SQL).df()
    got = commands.followup_plan(spark, path)
    assert list(got.columns) == list(expected.columns)
    if folder == "sf0.1":
        assert len(expected) > 0
    assert rows_of(got) == rows_of(expected)
