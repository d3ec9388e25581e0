"""Ready-to-run jobs: each takes a session and a folder of stored tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Parameters default to the values
the repair workflow uses (the ``bad-fees-v2`` configuration, 290 bps, 32 partitions, the
job whose stored status is ``RUNNING``), and every job reads whole tables. Jobs given the same
``work_dir`` see what the earlier ones wrote there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.keys import natural_uuid_text
from ledgermend.functions.scalars import scalar_of
from ledgermend.operators import (balances, checks, jobs, lifecycle, lineage, outbox, reconciliation, repair, reports,
                                  onset, seals, sketches, timelines)
from ledgermend.plans import comparison, planning
from ledgermend.sources.tables import Tables, table_path

BAD_CONFIG = "bad-fees-v2"
TARGET_BPS = 290
PARTITIONS = 32


def _t(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> Tables:
    """The stored tables, with what earlier jobs wrote to ``work_dir`` laid over them."""
    return open_store(spark, data_dir, work_dir).tables() if work_dir else Tables(spark, data_dir)


def default_job(t: Tables, job_id: str | None) -> str:
    return job_id if job_id is not None else repair.running_job_id(t.repair_jobs)


def default_plan_job_id(bad_config: str, target_bps: int, partitions: int) -> str:
    """A job id derived from the plan's parameters, used when the caller gives none."""
    return natural_uuid_text("repair-plan", bad_config, str(target_bps), str(partitions))


# Integrity checks.

def orphan_references(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return checks.orphan_references(t.ledger_entries, t.repair_items, t.repair_jobs, t.payments)


def invalid_payments(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return checks.invalid_payments(_t(spark, data_dir, work_dir).payments)


def unbalanced_ledgers(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return checks.unbalanced_ledgers(_t(spark, data_dir, work_dir).ledger_entries)


def duplicate_lineage(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return checks.duplicate_lineage(_t(spark, data_dir, work_dir).record_lineage)


def duplicate_keys(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return checks.duplicate_keys({name: getattr(t, name) for name, _ in checks.TABLE_KEYS})


def constraint_violations(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return checks.constraint_violations({name: getattr(t, name) for name in checks.RULES})


def invariant_validation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return checks.invariant_validation(t.payments, t.ledger_entries, t.record_lineage)


def remaining_wrong_fees(spark: SparkSession, data_dir: str, target_bps: int = TARGET_BPS,
                         work_dir: str | None = None) -> DataFrame:
    return checks.remaining_wrong_fees(_t(spark, data_dir, work_dir).payments, target_bps)


def fee_assess(spark: SparkSession, data_dir: str, bps: int | None = None, work_dir: str | None = None) -> DataFrame:
    return reports.fee_assess(_t(spark, data_dir, work_dir).payments, bps)


def fee_formula_drift(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return reports.fee_formula_drift(_t(spark, data_dir, work_dir).payments)


def ledger_account_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return reports.ledger_account_totals(_t(spark, data_dir, work_dir).ledger_entries)


def account_balance_mismatches(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return checks.account_balance_mismatches(t.payments, t.ledger_entries)


# Statements and the ledger's gaps.

def merchant_statement(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return balances.merchant_statement(t.ledger_entries, t.payments)


def stale_event_fees(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return balances.stale_event_fees(t.outbox_events, t.payments)


def fee_correction_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append an event to the outbox for each payment whose latest event states an old fee; returns these events.

    A stopped run leaves nothing that counts, and the next one adds the same events. With the same
    work folder, the relay sends them.
    """
    from ledgermend.session import fresh_dir

    store = open_store(spark, data_dir, work_dir)
    t = store.tables()
    events = store.write(balances.fee_correction_events(t.outbox_events, t.payments),
                         fresh_dir(spark, "events", f"{store.work}/fee-corrections"))
    if not events.isEmpty():
        last = t.outbox_events.agg(F.max("sequence_id")).first()[0] or 0
        store.write(balances.numbered_events(events, last, F.current_timestamp()),
                    table_path(fresh_dir(spark, "corrections", f"{store.work}/events"), "outbox_events"))
    return events.drop("event_id", "source_txid")


def payment_history(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every version of every payment, with the time it held, to look up what was charged at any moment."""
    t = _t(spark, data_dir, work_dir)
    return reconciliation.payment_history(t.payment_commands, t.repair_items)


def payment_reconciliation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return reconciliation.payment_reconciliation(t.payment_commands, t.repair_items, t.payments)


def ledger_backfill(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the ledger legs that captures and refunds should have left but did not; returns them."""
    from ledgermend.session import fresh_dir

    store = open_store(spark, data_dir, work_dir)
    t = store.tables()
    missing = store.write(balances.ledger_backfill(t.outbox_events, t.ledger_entries, t.repair_items),
                          fresh_dir(spark, "legs", f"{store.work}/ledger-gaps"))
    store.write(balances.backfilled_rows(missing, F.current_timestamp()),
                fresh_dir(spark, "legs", f"{store.work}/missing-legs"))
    return missing


# Lineage and the change stream.

def lineage_by_version(spark: SparkSession, data_dir: str, config_version: str = BAD_CONFIG,
                       code_version: str | None = None, work_dir: str | None = None) -> DataFrame:
    return lineage.lineage_by_version(_t(spark, data_dir, work_dir).record_lineage, config_version, code_version)


def discover_affected(spark: SparkSession, data_dir: str, bad_config: str = BAD_CONFIG,
                      work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return lineage.discover_affected(t.payments, t.record_lineage, bad_config)


def config_version_impact(spark: SparkSession, data_dir: str, target_bps: int = TARGET_BPS,
                          work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return lineage.config_version_impact(t.record_lineage, t.payments, target_bps)


def lineage_gap_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return lineage.lineage_gap_events(t.outbox_events, t.record_lineage)


def lineage_reconciliation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return lineage.lineage_reconciliation(t.outbox_events, t.record_lineage)


def envelope_decode(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return lineage.envelope_decode(_t(spark, data_dir, work_dir).cdc_records)


def lineage_merge(spark: SparkSession, data_dir: str, observed_at: Column | None = None,
                  work_dir: str | None = None) -> DataFrame:
    """Append the change events lineage does not hold yet; returns the appended rows.

    The rows go to a new folder in ``work_dir``, where later jobs find them; stored lineage is
    never rewritten. How many there are is counted while they are written, and reported in the
    folder's ``_metrics.json``.
    """
    from ledgermend.session import fresh_dir
    from ledgermend.sources.tables import write_json

    store = open_store(spark, data_dir, work_dir)
    target, inserted = fresh_dir(spark, "merge", f"{store.work}/lineage/merged"), Observation("merge")
    added = lineage.lineage_merge(store.base.cdc_records, store.lineage(), observed_at)
    stored = store.write(added.observe(inserted, F.count(F.lit(1)).alias("inserted")), target)
    write_json(spark, f"{target}/_metrics.json", inserted.get)
    return stored


def lineage_backfill(spark: SparkSession, data_dir: str, observed_at: Column | None = None,
                     work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return lineage.lineage_backfill(t.outbox_events, t.record_lineage, observed_at)


def change_topic_gaps(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return timelines.change_topic_gaps(t.cdc_records, t.outbox_events)


def config_in_force(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return timelines.config_in_force(t.ledger_entries, t.outbox_events)


def refund_bursts(spark: SparkSession, data_dir: str, pause_seconds: float = 3600,
                  work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return timelines.refund_bursts(t.outbox_events, t.payments, pause_seconds)


def incident_onset(spark: SparkSession, data_dir: str, penalty: float = onset.PENALTY,
                   work_dir: str | None = None) -> DataFrame:
    return onset.incident_onset(_t(spark, data_dir, work_dir).outbox_events, penalty)


def merchant_period_sketches(spark: SparkSession, data_dir: str, from_day: dt.date | None = None,
                             to_day: dt.date | None = None, work_dir: str | None = None) -> DataFrame:
    """Payments and usual fees per merchant in a period, answered from daily summaries.

    The summaries are made once in ``work_dir``; later calls with the same folder answer other periods
    without reading the events again.
    """
    from ledgermend.session import fresh_dir
    from ledgermend.sources.tables import committed_children

    root = f"{work_dir or fresh_dir(spark, 'periods')}/merchant-days"
    stored = committed_children(spark, root)
    if not stored:
        t = _t(spark, data_dir, work_dir)
        sketches.daily_summaries(t.outbox_events, t.payments).write.parquet(fresh_dir(spark, "summaries", root))
        stored = committed_children(spark, root)
    return sketches.period_answer(spark.read.parquet(stored[0]), from_day, to_day)


# The outbox.

def outbox_pending(spark: SparkSession, data_dir: str, limit: int | None = None,
                   work_dir: str | None = None) -> DataFrame:
    return outbox.outbox_pending(_t(spark, data_dir, work_dir).outbox_events, limit)


def outbox_publish(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return outbox.outbox_publish(_t(spark, data_dir, work_dir).outbox_events)


def outbox_mark_published(spark: SparkSession, data_dir: str, sent_ids: DataFrame | None = None,
                          sent_at: Column | None = None, work_dir: str | None = None) -> DataFrame:
    return outbox.outbox_mark_published(_t(spark, data_dir, work_dir).outbox_events, sent_ids, sent_at)


def outbox_replay(spark: SparkSession, data_dir: str, limit: int | None = None,
                  work_dir: str | None = None) -> DataFrame:
    return outbox.outbox_replay(_t(spark, data_dir, work_dir).outbox_events, limit)


# The payment lifecycle.

def _store_outputs(spark: SparkSession, root: str, transitions: DataFrame, outputs: dict) -> DataFrame:
    """Store ``transitions`` once, then each output derived from the stored copy; returns stored payments.

    ``outputs`` maps a folder name to a function of the stored transitions. Storing the
    transitions first fixes them (and cuts the lineage of any Python stage); the outputs
    are independent projections, written as concurrent jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    transitions.write.mode("errorifexists").parquet(f"{root}/transitions")
    stored = spark.read.parquet(f"{root}/transitions")
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        done = [pool.submit(derive(stored).write.mode("errorifexists").parquet, f"{root}/{name}")
                for name, derive in outputs.items()]
        for future in done:
            future.result()
    return spark.read.parquet(f"{root}/payments")


def _postings(transitions: DataFrame) -> DataFrame:
    return lifecycle.ledger_rows(lifecycle.ledger_legs(transitions))


def _events(transitions: DataFrame) -> DataFrame:
    return lifecycle.outbox_rows(lifecycle.outbox_events_of(transitions))


def _out_root(spark: SparkSession, out_dir: str | None, label: str) -> str:
    from ledgermend.session import fresh_dir

    return (out_dir or fresh_dir(spark, label)).rstrip("/")


def payment_lifecycle(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """Replay the command log and write payments, ledger legs, outbox events and rejects.

    The fold runs once; its outputs go to ``out_dir`` (default a new folder under the shared
    folder). Returns the stored payments.
    """
    life = lifecycle.payment_lifecycle(_t(spark, data_dir, work_dir).payment_commands)
    return _store_outputs(spark, _out_root(spark, out_dir, "lifecycle"), life.transitions, {
        "payments": lifecycle.final_states, "ledger_entries": _postings, "outbox_events": _events,
        "rejects": lifecycle.rejects})


def command_rejects(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return lifecycle.payment_lifecycle(_t(spark, data_dir, work_dir).payment_commands).rejects


def ledger_postings(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    transitions = lifecycle.payment_lifecycle(_t(spark, data_dir, work_dir).payment_commands).transitions
    return lifecycle.ledger_legs(transitions).select("seq", "payment_id", "account", "amount_cents", "entry_kind")


def outbox_emit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    transitions = lifecycle.payment_lifecycle(_t(spark, data_dir, work_dir).payment_commands).transitions
    return lifecycle.outbox_events_of(transitions)


def _bulk(spark: SparkSession, moves: DataFrame, label: str, out_dir: str | None,
          changed_only: bool = False) -> DataFrame:
    """Store the payment rows, ledger legs and outbox events of a bulk command's accepted moves."""
    return _store_outputs(spark, _out_root(spark, out_dir, label), moves, {
        "payments": lambda tr: lifecycle.final_states(tr, changed_only) if changed_only else lifecycle.final_of(tr),
        "ledger_entries": _postings, "outbox_events": _events})


def authorize(spark: SparkSession, data_dir: str, out_dir: str | None = None,
              work_dir: str | None = None) -> DataFrame:
    """New authorized payments, stored with one ``PAYMENT_AUTHORIZED`` event each and no legs."""
    t = _t(spark, data_dir, work_dir)
    return _bulk(spark, lifecycle.authorize_moves(t.payment_commands, t.payments), "authorize", out_dir)


def capture_authorized(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       work_dir: str | None = None) -> DataFrame:
    """Captured payments, stored with three ``CAPTURE`` legs and one ``PAYMENT_CAPTURED`` event each."""
    t = _t(spark, data_dir, work_dir)
    return _bulk(spark, lifecycle.capture_authorized_moves(t.payment_commands, t.payments), "capture-authorized",
                 out_dir)


def capture_direct(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """New captured payments, stored with three ``CAPTURE`` legs and one ``PAYMENT_CAPTURED`` event each."""
    t = _t(spark, data_dir, work_dir)
    return _bulk(spark, lifecycle.capture_direct_moves(t.payment_commands, t.payments), "capture-direct", out_dir)


def refund(spark: SparkSession, data_dir: str, out_dir: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Refunded payments, stored with three ``REFUND`` legs and one ``PAYMENT_REFUNDED`` event per accepted refund."""
    t = _t(spark, data_dir, work_dir)
    return _bulk(spark, lifecycle.refund_transitions(t.payment_commands, t.payments), "refund", out_dir,
                 changed_only=True)


# Planning.

def reprice(spark: SparkSession, data_dir: str, target_bps: int = TARGET_BPS,
            work_dir: str | None = None) -> DataFrame:
    return planning.reprice(_t(spark, data_dir, work_dir).payments, target_bps)


def plan_item_keys(spark: SparkSession, data_dir: str, job_id: str | None = None,
                   partitions: int = PARTITIONS, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return planning.plan_item_keys(t.payments, default_job(t, job_id), partitions)


def plan_preview(spark: SparkSession, data_dir: str, bad_config: str = BAD_CONFIG, target_bps: int = TARGET_BPS,
                 partitions: int = PARTITIONS, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return planning.plan_preview(t.payments, t.record_lineage, bad_config, target_bps, partitions)


def merchant_refund_due(spark: SparkSession, data_dir: str, bad_config: str = BAD_CONFIG,
                        target_bps: int = TARGET_BPS, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    drift = planning.with_target_fee(
        planning.implicated_drift(t.payments, t.record_lineage, bad_config, target_bps), target_bps)
    return reports.merchant_refund_due(drift)


def plan_fingerprint(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return planning.plan_fingerprint(_t(spark, data_dir, work_dir).repair_items)


def plan_head(spark: SparkSession, data_dir: str, job_id: str | None = None, n: int = 20,
              work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return planning.plan_head(t.repair_items, default_job(t, job_id), n)


def plan_diff(spark: SparkSession, data_dir: str, job_id: str | None = None, reviewed_job_id: str | None = None,
              work_dir: str | None = None) -> DataFrame:
    """What the job's plan would do otherwise than the dry run that was reviewed (by default the latest one)."""
    t = _t(spark, data_dir, work_dir)
    job = default_job(t, job_id)
    reviewed = reviewed_job_id or comparison.reviewed_job_id(t.repair_jobs, job)
    return comparison.plan_diff(t.repair_jobs, t.repair_items, job, reviewed)


# Job bookkeeping.

def item_state_counts(spark: SparkSession, data_dir: str, job_id: str | None = None,
                      work_dir: str | None = None) -> DataFrame:
    return jobs.item_state_counts(_t(spark, data_dir, work_dir).repair_items, job_id)


def unfinished_items(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return jobs.unfinished_items(t.repair_jobs, t.repair_items)


def job_status(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return jobs.job_status(t.repair_jobs, t.repair_items)


def partition_progress(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return jobs.partition_progress(_t(spark, data_dir, work_dir).repair_items)


def abandoned_claims(spark: SparkSession, data_dir: str, as_of: Column | None = None,
                     stale_after_ms: int = 2000, work_dir: str | None = None) -> DataFrame:
    return jobs.abandoned_claims(_t(spark, data_dir, work_dir).repair_items, as_of, stale_after_ms)


def duplicate_applies(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return jobs.duplicate_applies(_t(spark, data_dir, work_dir).audit_log)


def retry_total(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return jobs.retry_total(t.repair_items, t.repair_jobs)


def job_scorecard(spark: SparkSession, data_dir: str, job_id: str | None = None,
                  target_bps: int = TARGET_BPS, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return jobs.job_scorecard(t.repair_items, t.repair_jobs, t.audit_log, t.payments, default_job(t, job_id),
                              target_bps)


def latency_impact(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return reports.latency_impact(_t(spark, data_dir, work_dir).latency_samples)


def restoration_check(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return repair.restoration_check(t.repair_items, t.payments)


# Applying a plan, as views over one evaluation of the job's pending items.

def runnable_items(spark: SparkSession, data_dir: str, job_id: str | None = None,
                   work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    return repair.runnable_items(t.repair_jobs, t.repair_items, default_job(t, job_id))


def evaluate_job(t: Tables, job_id: str | None, written_fee: Column | None = None) -> tuple[str, DataFrame]:
    """The job id and the evaluation of its ``PENDING`` items against current payments and ledger."""
    job = default_job(t, job_id)
    repair.ensure_runnable(t.repair_jobs, job)
    evaluated = repair.evaluate_items(repair.pending_of(t.repair_items, job), t.payments, t.ledger_entries, job,
                                      written_fee)
    return job, evaluated


def detect_conflicts(spark: SparkSession, data_dir: str, job_id: str | None = None,
                     work_dir: str | None = None) -> DataFrame:
    return repair.detect_conflicts(evaluate_job(_t(spark, data_dir, work_dir), job_id)[1])


def apply_repair(spark: SparkSession, data_dir: str, job_id: str | None = None,
                 as_of: Column | None = None, work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    stamp = as_of if as_of is not None else F.current_timestamp()
    return repair.written_payments(t.payments, evaluate_job(t, job_id)[1], stamp, honour_postcondition=False)


def repair_postings(spark: SparkSession, data_dir: str, job_id: str | None = None,
                    work_dir: str | None = None) -> DataFrame:
    return repair.repair_postings(evaluate_job(_t(spark, data_dir, work_dir), job_id)[1])


def repair_postcondition(spark: SparkSession, data_dir: str, job_id: str | None = None,
                         written_fee: Column | None = None, work_dir: str | None = None) -> DataFrame:
    return repair.repair_postcondition(evaluate_job(_t(spark, data_dir, work_dir), job_id, written_fee)[1])


def compensating_rollback(spark: SparkSession, data_dir: str, job_id: str | None = None,
                          written_fee: Column | None = None, work_dir: str | None = None) -> DataFrame:
    """Restored payments of the items that fail their check; appends each one's legs and inverse legs once."""
    from ledgermend.session import fresh_dir

    store = open_store(spark, data_dir, work_dir)
    evaluated = evaluate_job(store.tables(), job_id, written_fee)[1]
    undone = store.write(evaluated.filter(F.col("state") == "ROLLED_BACK"),
                         fresh_dir(spark, "items", f"{store.work}/rollbacks"))
    legs = repair.repair_postings(undone).unionByName(repair.rollback_postings(undone))
    store.write(repair.as_ledger_rows(legs, F.current_timestamp()),
                fresh_dir(spark, "legs", f"{store.work}/rollback-legs"))
    return repair.compensating_rollback(undone)


def item_outcomes(spark: SparkSession, data_dir: str, job_id: str | None = None,
                  work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    job, evaluated = evaluate_job(t, job_id)
    return repair.item_outcomes(t.repair_items, evaluated, job)


def audit_trail(spark: SparkSession, data_dir: str, job_id: str | None = None,
                work_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir, work_dir)
    job, evaluated = evaluate_job(t, job_id)
    after = repair.items_after(t.repair_items, repair.item_outcomes(t.repair_items, evaluated, job), job)
    return jobs.audit_trail(evaluated, job, jobs.job_status(t.repair_jobs, after))


def audit_seal(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Seal the audit history day by day and store the seals in the work folder.

    Raises :class:`seals.BrokenSeal`, naming the first such day, when a day that an earlier call sealed
    has changed; nothing is stored then.
    """
    from ledgermend.session import fresh_dir
    from ledgermend.sources.tables import committed_children

    store = open_store(spark, data_dir, work_dir)
    root = f"{store.work}/seals"
    target = fresh_dir(spark, "seals", root)
    now = seals.daily_seals(store.audit())
    earlier = committed_children(spark, root)
    if earlier:
        broken = seals.first_broken_day(spark.read.parquet(*earlier), now)
        if broken is not None:
            raise seals.BrokenSeal(f"the audit rows of {broken} have changed since they were sealed")
    return store.write(now.withColumn("run", F.lit(target.rsplit("/", 1)[1])), target).drop("run")


def dry_run_proof(spark: SparkSession, data_dir: str, job_id: str | None = None,
                  work_dir: str | None = None) -> DataFrame:
    """Attempts to run each dry-run job, which must be refused, and compares version sums around the attempts."""
    from ledgermend.plans import store as store_mod

    store = open_store(spark, data_dir, work_dir)
    chosen = F.col("dry_run") if job_id is None else F.col("job_id") == F.lit(job_id)
    headers = store.jobs().filter(chosen).collect()
    before = jobs.version_sum(store.payments()).collect()[0]["version_sum"]
    for header in headers:
        if not header["dry_run"]:
            raise ValueError(f"job {header['job_id']} is not a dry run")
        try:
            store_mod.run_job(store, header["job_id"], header=header)
        except repair.RepairRefused:
            continue
        raise RuntimeError(f"the run of dry-run job {header['job_id']} was not refused")
    return jobs.dry_run_proof(before, store.payments(), store.audit(), store.jobs(), job_id)


# Workflows that write: each run gets a fresh work folder under the cluster's shared folder.

def open_store(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> "store_mod.RepairStore":
    from ledgermend.plans import store as store_mod
    from ledgermend.session import fresh_dir

    return store_mod.RepairStore(spark, data_dir, work_dir or fresh_dir(spark, "repair"))


def repair_plan_create(spark: SparkSession, data_dir: str, bad_config: str = BAD_CONFIG,
                       target_bps: int = TARGET_BPS, partitions: int = PARTITIONS, job_id: str | None = None,
                       dry_run: bool = False, work_dir: str | None = None) -> DataFrame:
    """Plan and persist the corrections; returns the stored plan's items with flat images."""
    from ledgermend.plans import store as store_mod

    store = open_store(spark, data_dir, work_dir)
    job = job_id or default_plan_job_id(bad_config, target_bps, partitions)
    stored = store_mod.create_plan(store, job, bad_config, target_bps, partitions, dry_run)
    return planning.flat_items(stored)


def repair_run(spark: SparkSession, data_dir: str, job_id: str | None = None, worker: str = "spark",
               work_dir: str | None = None) -> DataFrame:
    """Run the job's pending items and write everything that follows; returns the stored outcomes."""
    from ledgermend.plans import store as store_mod

    store = open_store(spark, data_dir, work_dir)
    job = default_job(store.base, job_id)
    return store_mod.run_job(store, job, worker).outcomes


def repair_resume(spark: SparkSession, data_dir: str, job_id: str | None = None, stale_after_ms: int = 2000,
                  worker: str = "spark-resume", work_dir: str | None = None) -> DataFrame:
    """Release stale claims and finish the job's unfinished items; returns their stored outcomes."""
    from ledgermend.plans import store as store_mod

    store = open_store(spark, data_dir, work_dir)
    job = default_job(store.base, job_id)
    return store_mod.run_job(store, job, worker, resume=True, stale_after_ms=stale_after_ms).outcomes


def followup_plan(spark: SparkSession, data_dir: str, job_id: str | None = None, new_job_id: str | None = None,
                  partitions: int = PARTITIONS, work_dir: str | None = None) -> DataFrame:
    """Resume the run, then plan what is still wrong as a new job; returns the new plan's items."""
    from ledgermend.plans import store as store_mod

    store = open_store(spark, data_dir, work_dir)
    job = default_job(store.base, job_id)
    store_mod.run_job(store, job, "spark-resume", resume=True)
    header = store.jobs().filter(F.col("job_id") == F.lit(job)).collect()[0]
    new_job = new_job_id or natural_uuid_text("followup", job)
    stored = store_mod.create_plan(store, new_job, header["bad_config_version"], header["target_fee_bps"],
                                   partitions)
    return planning.flat_items(stored)


def incident_repair(spark: SparkSession, data_dir: str, bad_config: str = BAD_CONFIG, target_bps: int = TARGET_BPS,
                    partitions: int = PARTITIONS, job_id: str | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Take in new change events, plan, apply and validate; returns each planned payment's outcome.

    Every step sees what the earlier ones wrote to the work folder. Called again with the same
    folder and job after a stop, it keeps the finished steps. The invariant counts over the
    result are stored in the folder, under ``validation``.
    """
    from ledgermend.plans import store as store_mod
    from ledgermend.session import fresh_dir

    store = open_store(spark, data_dir, work_dir)
    job = job_id or natural_uuid_text("incident", bad_config, str(target_bps), str(partitions))
    header = store.jobs().filter(F.col("job_id") == F.lit(job))
    if header.isEmpty():
        lineage_merge(spark, data_dir, work_dir=store.work)
        store_mod.create_plan(store, job, bad_config, target_bps, partitions)
        header = store.jobs().filter(F.col("job_id") == F.lit(job))
    if header.first()["status"] == "PLANNED":
        store_mod.run_job(store, job)
    t = store.tables()
    store.write(checks.invariant_validation(t.payments, t.ledger_entries, t.record_lineage),
                fresh_dir(spark, "counts", f"{store.work}/validation"))
    return store.outcomes(job).select(
        "payment_id", "state", "error", F.col("before_image.feeBps").alias("before_fee_bps"),
        F.col("before_image.feeCents").alias("before_fee_cents"), "fee_bps", "fee_cents", "merchant_net_cents",
        "row_version")


def snapshot_differences(spark: SparkSession, data_dir: str, first: DataFrame | None = None,
                         second: DataFrame | None = None, job_id: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Payments that differ between two copies, by default the stored table and the one that the job's run leaves."""
    from ledgermend.plans import snapshots
    from ledgermend.plans import store as store_mod

    store = open_store(spark, data_dir, work_dir)
    if second is None:
        store_mod.run_job(store, default_job(store.base, job_id))
    return snapshots.snapshot_differences(first if first is not None else store.base.payments,
                                          second if second is not None else store.payments())


def repair_reversal(spark: SparkSession, data_dir: str, job_id: str | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Undo the job's applied corrections, by default those of the one that ended with conflicts.

    Payments that changed since the repair stay as they are and are reported as conflicts.
    """
    from ledgermend.plans.reversal import reverse_job

    store = open_store(spark, data_dir, work_dir)
    return reverse_job(store, job_id or repair.only_job_id(store.base.repair_jobs, "COMPLETED_WITH_CONFLICTS"))


def affected_discovery_export(spark: SparkSession, data_dir: str, bad_config: str = BAD_CONFIG,
                              output_path: str | None = None, metrics_path: str | None = None,
                              work_dir: str | None = None) -> DataFrame:
    """Export the affected payments as a new Parquet review copy with count metrics; returns the copy.

    Copies go under ``output_path`` (default a new folder under the shared folder); the
    newest finished copy there is the current one.
    """
    from ledgermend.session import fresh_dir
    from ledgermend.sources import export

    out = output_path or fresh_dir(spark, "affected")
    t = _t(spark, data_dir, work_dir)
    metrics = export.affected_export(lineage.discover_affected(t.payments, t.record_lineage, bad_config), out,
                                     metrics_path)
    return spark.read.parquet(metrics["copy_path"])


def run_report(spark: SparkSession, data_dir: str, job_id: str | None = None, work_dir: str | None = None,
               report_path: str | None = None) -> DataFrame:
    """Resume the interrupted job, plan and run the follow-up, and report the three runs as one row.

    The first run is the one already recorded in the stored items (its applies and the span
    of its completion times); the resumed and follow-up runs are timed here. The report is
    also written as JSON next to the work folder.
    """
    from ledgermend.plans import store as store_mod
    from ledgermend.sources.tables import write_json

    store = open_store(spark, data_dir, work_dir)
    job = default_job(store.base, job_id)
    first_items = store.items().filter(F.col("job_id") == F.lit(job))
    first = reports.run_summary("first", first_items.filter(F.col("state").isin("APPLIED", "CONFLICT",
                                                                                "ROLLED_BACK")),
                                F.lit(0.0))
    first_elapsed = first_items.agg(
        ((F.unix_micros(F.max("completed_at")) - F.unix_micros(F.min("claimed_at"))) / 1000.0).alias("ms"))
    first = first.withColumn("elapsed_ms", F.coalesce(scalar_of(first_elapsed, "ms"), F.lit(0.0)))
    resumed = store_mod.run_job(store, job, "spark-resume", resume=True)
    header = store.jobs().filter(F.col("job_id") == F.lit(job)).collect()[0]
    followup_job = natural_uuid_text("followup", job)
    followup_items = store_mod.create_plan(store, followup_job, header["bad_config_version"],
                                           header["target_fee_bps"], PARTITIONS)
    followup = store_mod.run_job(store, followup_job, "spark-followup")
    summaries = (first.unionByName(reports.run_summary("resumed", resumed.outcomes, resumed.elapsed_ms))
                 .unionByName(reports.run_summary("followup", followup.outcomes, followup.elapsed_ms)))
    t = store.tables()
    report = reports.run_report(
        summaries, checks.invariant_validation(t.payments, t.ledger_entries, t.record_lineage),
        checks.remaining_wrong_fees(t.payments, header["target_fee_bps"]), jobs.duplicate_applies(t.audit_log),
        followup_items, checks.account_balance_mismatches(t.payments, t.ledger_entries))
    stored = store.write(report, f"{store.work}/report")
    row = stored.collect()[0].asDict()
    write_json(spark, report_path or f"{store.work}/report.json", row)
    return stored


# Streams, run to the end of their input (trigger availableNow) with a checkpoint each.

def _stream_dirs(spark: SparkSession, work_dir: str | None, label: str, *names: str) -> list[str]:
    """Folders of a stream; with the same ``work_dir`` a later call goes on where the last one stopped."""
    from ledgermend.session import fresh_dir

    root = f"{work_dir.rstrip('/')}/{label}" if work_dir else fresh_dir(spark, label)
    return [f"{root}/{name}" for name in names]


def outbox_relay(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish every unsent outbox event to a topic folder, at least once; returns the records sent."""
    from ledgermend.streaming import jobs as streams

    topic, acks, checkpoint = _stream_dirs(spark, work_dir, "relay", "topic", "acks", "checkpoint")
    sent = streams.outbox_relay(spark, data_dir, topic, acks, checkpoint)
    # Events that other jobs added are a source of their own each, since a stream can't gain sources later.
    for added in open_store(spark, data_dir, work_dir).event_dirs() if work_dir else []:
        name = added.rstrip("/").rsplit("/", 1)[1]
        sent = sent.unionByName(streams.outbox_relay(
            spark, added, *_stream_dirs(spark, work_dir, f"relay/added/{name}", "topic", "acks", "checkpoint")))
    return sent


def lineage_ingest_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Consume the change records into new lineage rows; returns what the stream has appended so far."""
    from ledgermend.streaming import jobs as streams

    store = open_store(spark, data_dir, work_dir)
    quarantine, checkpoint = _stream_dirs(spark, store.work, "ingest", "quarantine", "checkpoint")
    return streams.lineage_ingest_stream(spark, data_dir, store.lineage("merged"), f"{store.work}/lineage/ingested",
                                         quarantine, checkpoint)


def payment_lifecycle_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the command log as a stream with per-payment state; returns the payments."""
    from ledgermend.streaming import jobs as streams

    transitions, checkpoint = _stream_dirs(spark, work_dir, "lifecycle", "transitions", "checkpoint")
    return streams.payment_lifecycle_stream(spark, data_dir, transitions, checkpoint).payments


def fee_watch_stream(spark: SparkSession, data_dir: str, target_bps: int = TARGET_BPS,
                     work_dir: str | None = None) -> DataFrame:
    """Captures per hour, versions and rate in the change topic, with what was charged above the target rate."""
    from ledgermend.streaming import fee_watch

    captures, checkpoint = _stream_dirs(spark, work_dir, "fee-watch", "captures", "checkpoint")
    return fee_watch.fee_watch_stream(spark, data_dir, captures, checkpoint, target_bps)


def ledger_balances_incremental(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Balances per payment and account, kept in the work folder and brought up to date from new entries only."""
    from ledgermend.streaming import running

    state, checkpoint = _stream_dirs(spark, work_dir, "balances", "state", "checkpoint")
    return running.ledger_balances(spark, data_dir, state, checkpoint)


def undelivered_events_stream(spark: SparkSession, data_dir: str, max_delay_seconds: float = 3600,
                              work_dir: str | None = None) -> DataFrame:
    """Events that the change topic delivered late, or not at all."""
    from ledgermend.streaming import running

    state, checkpoint = _stream_dirs(spark, work_dir, "undelivered", "state", "checkpoint")
    return running.undelivered_events(spark, data_dir, state, checkpoint, max_delay_seconds)


def stale_authorizations_stream(spark: SparkSession, data_dir: str, max_age_seconds: float = 7 * 86_400,
                                work_dir: str | None = None) -> DataFrame:
    """Authorizations that were not captured in time."""
    from ledgermend.streaming import running

    state, checkpoint = _stream_dirs(spark, work_dir, "authorizations", "state", "checkpoint")
    return running.stale_authorizations(spark, data_dir, state, checkpoint, max_age_seconds)
