"""Payment lifecycle: apply authorize, capture and refund commands per payment, in order.

While a payment's refunds stay within its capture, which commands are accepted follows from what
came first and from running sums, so Spark's window functions replay it. Where more is asked back
than was captured, acceptance depends on everything accepted before (a rejected refund uses up
nothing, so a later smaller one may pass), which no running aggregate can express. The commands of
these payments are hash-partitioned by payment and sorted by sequence, and one pass of
:func:`apply_command` walks each partition carrying only the current payment's state, so a payment
with very many commands streams through without being collected. Both ways give the same
transitions; ledger legs, outbox events and rejects are projections of them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermend.functions.keys import natural_uuid
from ledgermend.functions.pricing import bps_valid, fee_due
from ledgermend.operators.checks import distinct_payments
from ledgermend.schemas import COMMANDS_SCHEMA, PAYMENT_COLUMNS
from ledgermend.session import ship_package

MAX_BPS = 10_000


@dataclass(frozen=True)
class PaymentState:
    merchant_id: str | None
    amount_cents: int
    fee_bps: int
    fee_cents: int
    merchant_net_cents: int
    status: str
    captured_cents: int
    refunded_cents: int
    code_version: str | None
    config_version: str | None
    row_version: int
    updated_at: object


def _fee(captured: int, refunded: int, bps: int) -> int:
    return ((captured - refunded) * bps + 5000) // 10000


def _priced(state: PaymentState, code: str | None, config: str | None, ts) -> PaymentState:
    fee = _fee(state.captured_cents, state.refunded_cents, state.fee_bps)
    return replace(state, fee_cents=fee, merchant_net_cents=state.captured_cents - state.refunded_cents - fee,
                   code_version=code, config_version=config, updated_at=ts)


def _bps_ok(bps) -> bool:
    return bps is not None and 0 <= bps <= MAX_BPS


def apply_command(state: PaymentState | None, command: str, merchant_id, amount, bps, code, config, ts):
    """One command against one payment's state: ``(new_state, rejection_reason)``.

    The reason is None when the command is accepted; a rejected command leaves the state as it was.
    """
    if command in ("AUTHORIZE", "DIRECT_CAPTURE"):
        if state is not None:
            return state, "payment exists"
        if amount is None or amount <= 0:
            return state, "non-positive amount"
        if merchant_id is None:
            return state, "missing merchant"
        if command == "AUTHORIZE":
            new = PaymentState(merchant_id, amount, 0, 0, 0, "AUTHORIZED", 0, 0, None, None, 0, None)
        else:
            if not _bps_ok(bps):
                return state, "invalid fee rate"
            new = PaymentState(merchant_id, amount, bps, 0, 0, "CAPTURED", amount, 0, None, None, 0, None)
        return _priced(new, code, config, ts), None
    if command == "CAPTURE":
        if state is None:
            return state, "unknown payment"
        if state.status != "AUTHORIZED":
            return state, "not authorized"
        if not _bps_ok(bps):
            return state, "invalid fee rate"
        new = replace(state, captured_cents=state.amount_cents, fee_bps=bps, status="CAPTURED",
                      row_version=state.row_version + 1)
        return _priced(new, code, config, ts), None
    if command == "REFUND":
        if state is None:
            return state, "unknown payment"
        if amount is None or amount <= 0:
            return state, "non-positive amount"
        refunded = state.refunded_cents + amount
        if refunded > state.captured_cents:
            return state, "refund exceeds capture"
        status = "REFUNDED" if refunded == state.captured_cents else "PARTIALLY_REFUNDED"
        new = replace(state, refunded_cents=refunded, status=status, row_version=state.row_version + 1)
        return _priced(new, code, config, ts), None
    return state, "unknown command"


# Rows fed to the fold: commands ("C") and, optionally, seed rows ("S") holding a payment's stored state.
FOLD_INPUT = ("kind", "payment_id", "seq", "command", "merchant_id", "amount_cents", "fee_bps", "code_version",
              "config_version", "source_txid", "ts", "fee_cents", "merchant_net_cents", "status",
              "captured_cents", "refunded_cents", "row_version")

STATE_FIELDS = (
    ("merchant_id", T.StringType()), ("amount_cents", T.LongType()), ("fee_bps", T.IntegerType()),
    ("fee_cents", T.LongType()), ("merchant_net_cents", T.LongType()), ("status", T.StringType()),
    ("captured_cents", T.LongType()), ("refunded_cents", T.LongType()), ("code_version", T.StringType()),
    ("config_version", T.StringType()), ("row_version", T.LongType()), ("updated_at", T.TimestampType()),
)

# One "command" row per command with the state after it, and one "final" row per payment.
TRANSITIONS = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("payment_id", T.StringType()),
     T.StructField("seq", T.LongType()), T.StructField("command", T.StringType()),
     T.StructField("accepted", T.BooleanType()), T.StructField("reason", T.StringType()),
     T.StructField("command_amount_cents", T.LongType()), T.StructField("fee_before_cents", T.LongType()),
     T.StructField("source_txid", T.LongType()), T.StructField("ts", T.TimestampType()),
     T.StructField("changed", T.BooleanType())]
    + [T.StructField(name, dtype) for name, dtype in STATE_FIELDS])

_ARROW_TYPES = {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32(),
                T.BooleanType(): pa.bool_(), T.TimestampType(): pa.timestamp("us", tz="UTC")}
_OUT_SCHEMA = pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType]) for f in TRANSITIONS.fields])


class _Fold:
    """Walks rows sorted by (payment_id, kind seed-first, seq), carrying one payment's state."""

    def __init__(self):
        self.out = {name: [] for name in _OUT_SCHEMA.names}
        self.key = None
        self.state: PaymentState | None = None
        self.changed = False
        self.last_seq = None
        self.seeded = False

    def _emit(self, kind, seq, command, accepted, reason, amount, fee_before, txid, ts):
        s = self.state
        row = {"kind": kind, "payment_id": self.key, "seq": seq, "command": command, "accepted": accepted,
               "reason": reason, "command_amount_cents": amount, "fee_before_cents": fee_before,
               "source_txid": txid, "ts": ts, "changed": self.changed}
        for name, _ in STATE_FIELDS:
            row[name] = getattr(s, name) if s is not None else None
        for name, value in row.items():
            self.out[name].append(value)

    def _close(self):
        if self.key is not None and self.state is not None:
            self._emit("final", self.last_seq, None, None, None, None, None, None, None)

    def feed(self, batch: pa.RecordBatch):
        cols = {name: batch.column(name).to_pylist() for name in FOLD_INPUT}
        for i in range(batch.num_rows):
            key = cols["payment_id"][i]
            if key != self.key:
                self._close()
                self.key, self.state, self.changed, self.last_seq, self.seeded = key, None, False, None, False
            if cols["kind"][i] == "S":
                if not self.seeded:
                    self.seeded = True
                    stored = [cols[name if name != "updated_at" else "ts"][i] for name, _ in STATE_FIELDS]
                    self.state = PaymentState(*stored) if any(value is not None for value in stored) else None
                    self.last_seq = cols["seq"][i]
                continue
            seq = cols["seq"][i]
            if seq is not None and self.last_seq is not None and seq <= self.last_seq:
                continue  # a repeat of a command applied before
            self.last_seq = seq
            before = self.state
            self.state, reason = apply_command(before, cols["command"][i], cols["merchant_id"][i],
                                               cols["amount_cents"][i], cols["fee_bps"][i],
                                               cols["code_version"][i], cols["config_version"][i], cols["ts"][i])
            if reason is None:
                self.changed = True
            fee_before = fee_at_own_rate(before)
            self._emit("command", seq, cols["command"][i], reason is None, reason, cols["amount_cents"][i],
                       fee_before, cols["source_txid"][i], cols["ts"][i])

    def flush(self, final: bool = False) -> pa.RecordBatch:
        if final:
            self._close()
        batch = pa.RecordBatch.from_pydict(self.out, schema=_OUT_SCHEMA)
        self.out = {name: [] for name in _OUT_SCHEMA.names}
        return batch


def fee_at_own_rate(payment: PaymentState | None) -> int | None:
    """The fee that a payment's own rate gives, which a refund's legs start from even if another one is stored."""
    if payment is None or payment.fee_bps is None or not payment.captured_cents:
        return payment.fee_cents if payment is not None else None
    return _fee(payment.captured_cents, payment.refunded_cents, payment.fee_bps)


def _fold_partition(batches):
    fold = _Fold()
    for batch in batches:
        fold.feed(batch)
        yield fold.flush()
    yield fold.flush(final=True)


def command_rows(commands: DataFrame) -> DataFrame:
    return commands.select(
        F.lit("C").alias("kind"), "payment_id", "seq", "command", "merchant_id", "amount_cents", "fee_bps",
        "code_version", "config_version", "source_txid", "ts", F.lit(None).cast("long").alias("fee_cents"),
        F.lit(None).cast("long").alias("merchant_net_cents"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("long").alias("captured_cents"), F.lit(None).cast("long").alias("refunded_cents"),
        F.lit(None).cast("long").alias("row_version"))


def seed_rows(payments: DataFrame) -> DataFrame:
    last_seq = F.col("last_seq") if "last_seq" in payments.columns else F.lit(None).cast("long")
    return payments.select(
        F.lit("S").alias("kind"), "payment_id", last_seq.alias("seq"),
        F.lit(None).cast("string").alias("command"), "merchant_id", "amount_cents", "fee_bps", "code_version",
        "config_version", F.lit(None).cast("long").alias("source_txid"), F.col("updated_at").alias("ts"),
        "fee_cents", "merchant_net_cents", "status", "captured_cents", "refunded_cents", "row_version")


def fold_commands(commands: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Apply every command per payment in ``seq`` order; returns :data:`TRANSITIONS` rows.

    ``seed`` optionally gives stored payment state to start from; with a column ``last_seq``, commands
    up to that one were applied before and are skipped. One shuffle on
    ``payment_id`` and a sort within each partition bring each payment's rows together in
    order; exact repeats of a command end up adjacent and are skipped.
    """
    ship_package(commands.sparkSession)
    rows = command_rows(commands)
    if seed is not None:
        rows = rows.unionByName(seed_rows(seed))
    ordered = rows.repartition("payment_id").sortWithinPartitions("payment_id", F.col("kind").desc(), "seq")
    return ordered.mapInArrow(_fold_partition, TRANSITIONS)


# The replay of payments whose refunds stay within their capture, in SQL expressions.

UPTO = "OVER (PARTITION BY payment_id ORDER BY seq ROWS UNBOUNDED PRECEDING)"
RATE_OK = f"coalesce(fee_bps BETWEEN 0 AND {MAX_BPS}, false)"
POSITIVE = "coalesce(amount_cents > 0, false)"
REFUND_REASON = f"WHEN NOT {POSITIVE} THEN 'non-positive amount' WHEN captured IS NULL THEN 'refund exceeds capture'"


def _fee_sql(captured: str, refunded: str, bps: str) -> str:
    """:func:`fee_due` as SQL text."""
    return f"CAST(floor((CAST({captured} - {refunded} AS DECIMAL(38,0)) * {bps} + 5000) / 10000) AS BIGINT)"


def _once(commands: DataFrame) -> DataFrame:
    """Each command once, with all of a payment's commands in one partition."""
    return commands.select(*COMMANDS_SCHEMA.fieldNames()).repartition("payment_id").dropDuplicates(["payment_id", "seq"])


def _sums_of_refunds(rows: DataFrame, before: str) -> DataFrame:
    """Add ``refunded``, the sum of refunds that count, and ``exceeds`` where it ever passes the capture.

    ``captured`` is null while nothing can be refunded, and ``before`` is what had been refunded already.
    """
    counted = rows.selectExpr("*", f"CASE WHEN command = 'REFUND' AND {POSITIVE} AND captured IS NOT NULL "
                                   "THEN amount_cents ELSE 0 END AS refund")
    return counted.selectExpr("*", f"{before} + sum(refund) {UPTO} AS refunded").selectExpr(
        "*", "coalesce(max(refund > 0 AND refunded > captured) OVER (PARTITION BY payment_id), false) AS exceeds")


def _as_transitions(rows: DataFrame, state: dict[str, str], fee_before: str) -> DataFrame:
    """:data:`TRANSITIONS` of rows with a ``reason``: one per command, and one after a payment's last command.

    A row ``exists`` where its payment does after the command.
    """
    own = {"command": "command", "accepted": "reason IS NULL", "reason": "reason", "command_amount_cents": "amount_cents",
           "fee_before_cents": fee_before, "source_txid": "source_txid", "ts": "ts"}
    shown = rows.selectExpr(
        "payment_id", "seq", "changed", *[f"{value} AS own_{name}" for name, value in own.items()],
        *[f"CASE WHEN exists THEN {value} END AS state_{name}" for name, value in state.items()],
        "CASE WHEN exists AND lead(seq) OVER (PARTITION BY payment_id ORDER BY seq) IS NULL "
        "THEN array('command', 'final') ELSE array('command') END AS kinds").selectExpr("*", "explode(kinds) AS kind")

    def value(name: str) -> str:
        return f"CASE WHEN kind = 'command' THEN own_{name} END" if name in own else f"state_{name}" if name in state else name

    return shown.selectExpr(*[f"CAST({value(f.name)} AS {f.dataType.simpleString()}) AS {f.name}" for f in TRANSITIONS])


def replay(commands: DataFrame) -> DataFrame:
    """Apply every command per payment from nothing; returns :data:`TRANSITIONS` rows.

    A payment begins with its first valid authorization or direct capture, and an authorized one is
    captured by the first valid capture after that. From then on refunds add up.
    """
    bad_start = (f"CASE WHEN NOT {POSITIVE} THEN 'non-positive amount' WHEN merchant_id IS NULL THEN 'missing merchant' "
                 f"WHEN command = 'DIRECT_CAPTURE' AND NOT {RATE_OK} THEN 'invalid fee rate' END")
    rows = _once(commands).selectExpr("*", f"""
        first(CASE WHEN command IN ('AUTHORIZE', 'DIRECT_CAPTURE') AND {bad_start} IS NULL
              THEN struct(seq, command, merchant_id, amount_cents, fee_bps) END) IGNORE NULLS {UPTO} AS start""")
    rows = rows.selectExpr("*", f"""
        CASE WHEN start.command = 'DIRECT_CAPTURE' THEN struct(start.seq, start.fee_bps)
             ELSE first(CASE WHEN command = 'CAPTURE' AND start IS NOT NULL AND {RATE_OK} THEN struct(seq, fee_bps) END)
                  IGNORE NULLS {UPTO} END AS capture""")
    rows = _sums_of_refunds(rows.selectExpr("*", "CASE WHEN capture IS NOT NULL THEN start.amount_cents END AS captured"), "0")

    easy = rows.filter("NOT exceeds").selectExpr("*", "start IS NOT NULL AS exists", "start IS NOT NULL AS changed", f"""
        CASE WHEN command IN ('AUTHORIZE', 'DIRECT_CAPTURE')
             THEN CASE WHEN start IS NULL THEN {bad_start} WHEN start.seq <> seq THEN 'payment exists' END
             WHEN command IS NULL OR command NOT IN ('CAPTURE', 'REFUND') THEN 'unknown command'
             WHEN start IS NULL THEN 'unknown payment'
             WHEN command = 'REFUND' THEN CASE {REFUND_REASON} END
             WHEN capture IS NULL THEN 'invalid fee rate' WHEN capture.seq <> seq THEN 'not authorized' END AS reason""")
    easy = easy.selectExpr(
        "*", f"last(CASE WHEN reason IS NULL THEN struct(code_version, config_version, ts) END) IGNORE NULLS {UPTO} AS writer",
        f"count_if(reason IS NULL) {UPTO} - 1 AS version", "coalesce(captured, 0) AS taken", "coalesce(capture.fee_bps, 0) AS bps")
    fee = _fee_sql("taken", "refunded", "bps")
    done = _as_transitions(easy, {
        "merchant_id": "start.merchant_id", "amount_cents": "start.amount_cents", "fee_bps": "bps", "fee_cents": fee,
        "merchant_net_cents": f"taken - refunded - {fee}",
        "status": "CASE WHEN captured IS NULL THEN 'AUTHORIZED' WHEN refunded = 0 THEN 'CAPTURED' "
                  "WHEN refunded = captured THEN 'REFUNDED' ELSE 'PARTIALLY_REFUNDED' END",
        "captured_cents": "taken", "refunded_cents": "refunded", "code_version": "writer.code_version",
        "config_version": "writer.config_version", "row_version": "version", "updated_at": "writer.ts"},
        f"CASE WHEN start.seq < seq THEN CASE WHEN capture.seq < seq THEN {_fee_sql('taken', '(refunded - refund)', 'bps')} ELSE 0 END END")
    return done.unionByName(fold_commands(rows.filter("exceeds").select(*COMMANDS_SCHEMA.fieldNames())))


def final_states(transitions: DataFrame, changed_only: bool = False) -> DataFrame:
    """Each payment's state after its last command, in the payments layout."""
    rows = transitions.filter(F.col("kind") == "final")
    if changed_only:
        rows = rows.filter(F.col("changed"))
    return rows.select(*PAYMENT_COLUMNS)


def accepted(transitions: DataFrame) -> DataFrame:
    return transitions.filter((F.col("kind") == "command") & F.col("accepted"))


def ledger_legs(transitions: DataFrame) -> DataFrame:
    """Three signed legs per accepted capture or refund; each command's legs sum to zero."""
    moves = accepted(transitions).filter(F.col("command").isin("CAPTURE", "DIRECT_CAPTURE", "REFUND"))
    is_refund = F.col("command") == "REFUND"
    refund = F.col("command_amount_cents")
    fee_drop = F.col("fee_before_cents") - F.col("fee_cents")
    captured, fee = F.col("captured_cents"), F.col("fee_cents")

    def leg(account, capture_amount, refund_amount):
        return F.struct(F.lit(account).alias("account"),
                        F.when(is_refund, refund_amount).otherwise(capture_amount).alias("amount_cents"))

    legs = F.array(leg("CUSTOMER", -captured, refund),
                   leg("MERCHANT", captured - fee, -refund + fee_drop),
                   leg("PLATFORM_FEE", fee, -fee_drop))
    return moves.select("seq", "payment_id", F.when(is_refund, "REFUND").otherwise("CAPTURE").alias("entry_kind"),
                        "ts", F.inline(legs)) \
        .select("seq", "payment_id", "account", F.col("amount_cents").cast("long").alias("amount_cents"),
                "entry_kind", "ts")


def ledger_rows(legs: DataFrame) -> DataFrame:
    """Legs in the ledger layout, with ids derived from the command and account."""
    return legs.select(natural_uuid(F.lit("ledger"), "seq", "account").alias("entry_id"), "payment_id", "account",
                       "amount_cents", "entry_kind", F.lit(None).cast("string").alias("repair_job_id"),
                       F.col("ts").alias("created_at"))


def outbox_events_of(transitions: DataFrame) -> DataFrame:
    """One outbox event per accepted command, with the payload of its type."""
    rows = accepted(transitions)
    cmd = F.col("command")
    event_type = (F.when(cmd == "AUTHORIZE", "PAYMENT_AUTHORIZED")
                  .when(cmd.isin("CAPTURE", "DIRECT_CAPTURE"), "PAYMENT_CAPTURED")
                  .otherwise("PAYMENT_REFUNDED"))
    pid = F.col("payment_id").alias("paymentId")
    payload = (F.when(cmd == "AUTHORIZE", F.to_json(F.struct(pid, F.col("amount_cents").alias("amountCents"))))
               .when(cmd == "REFUND", F.to_json(F.struct(
                   pid, F.col("command_amount_cents").alias("refundCents"),
                   F.col("refunded_cents").alias("totalRefundedCents"), F.col("fee_cents").alias("feeCents"))))
               .otherwise(F.to_json(F.struct(
                   pid, F.col("amount_cents").alias("amountCents"), F.col("fee_bps").alias("feeBps"),
                   F.col("fee_cents").alias("feeCents"), F.col("merchant_net_cents").alias("merchantNetCents")))))
    return rows.select("seq", F.col("payment_id").alias("aggregate_id"), event_type.alias("event_type"),
                       "source_txid", "code_version", "config_version", payload.alias("payload"),
                       F.col("ts").alias("created_at"))


def outbox_rows(events: DataFrame) -> DataFrame:
    """Events in the outbox layout: sequence from the command, ids from the sequence, unpublished."""
    return events.select(F.col("seq").alias("sequence_id"), natural_uuid(F.lit("event"), "seq").alias("event_id"),
                         "aggregate_id", "event_type", "source_txid", "code_version", "config_version", "payload",
                         "created_at", F.lit(None).cast("timestamp").alias("published_at"))


def rejects(transitions: DataFrame) -> DataFrame:
    """Commands the rules refused, with a short reason."""
    return (transitions.filter((F.col("kind") == "command") & ~F.col("accepted"))
            .select("seq", "payment_id", "command", "reason"))


@dataclass
class Lifecycle:
    """Every output of one replay, derived from the same transitions."""
    transitions: DataFrame

    @property
    def payments(self) -> DataFrame:
        return final_states(self.transitions)

    @property
    def ledger(self) -> DataFrame:
        return ledger_rows(ledger_legs(self.transitions))

    @property
    def outbox(self) -> DataFrame:
        return outbox_rows(outbox_events_of(self.transitions))

    @property
    def rejects(self) -> DataFrame:
        return rejects(self.transitions)


def payment_lifecycle(commands: DataFrame) -> Lifecycle:
    """Replay a command log from nothing: payments, ledger legs, outbox events and rejects."""
    return Lifecycle(replay(commands))


def refund_transitions(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply refund commands to the stored state of the payments they name; returns :data:`TRANSITIONS` rows.

    Only payments with at least one refund command are looked up, so the refunded payments move,
    not the whole payments table.
    """
    refunds = commands.filter(F.col("command") == "REFUND")
    targets = distinct_payments(payments.join(refunds.select("payment_id"), "payment_id", "left_semi"))
    stored = targets.select("payment_id", F.struct(*[
        F.col(name) for name, _ in STATE_FIELDS]).alias("stored"))
    rows = _sums_of_refunds(_once(refunds).join(stored, "payment_id", "left").selectExpr(
        "*", "CASE WHEN stored.captured_cents > 0 THEN stored.captured_cents END AS captured"), "coalesce(stored.refunded_cents, 0)")

    easy = rows.filter("NOT exceeds").selectExpr("*", "stored IS NOT NULL AS exists", f"""
        CASE WHEN stored IS NULL THEN 'unknown payment' {REFUND_REASON} END AS reason""").selectExpr(
        "*", f"last(CASE WHEN reason IS NULL THEN struct(code_version, config_version, ts) END) IGNORE NULLS {UPTO} AS writer",
        f"count_if(reason IS NULL) {UPTO} AS steps").selectExpr("*", "steps > 0 AS changed")
    fee = _fee_sql("captured", "refunded", "stored.fee_bps")
    now = {"fee_cents": fee, "merchant_net_cents": f"captured - refunded - {fee}",
           "status": "CASE WHEN refunded = captured THEN 'REFUNDED' ELSE 'PARTIALLY_REFUNDED' END", "refunded_cents": "refunded",
           "code_version": "writer.code_version", "config_version": "writer.config_version",
           "row_version": "stored.row_version + steps", "updated_at": "writer.ts"}
    state = {name: f"CASE WHEN changed THEN {now[name]} ELSE stored.{name} END" if name in now else f"stored.{name}"
             for name, _ in STATE_FIELDS}
    fee_before = (f"CASE WHEN captured IS NOT NULL AND stored.fee_bps IS NOT NULL "
                  f"THEN {_fee_sql('captured', '(refunded - refund)', 'stored.fee_bps')} ELSE stored.fee_cents END")
    hard = rows.filter("exceeds").select(*COMMANDS_SCHEMA.fieldNames())
    return _as_transitions(easy, state, fee_before).unionByName(
        fold_commands(hard, seed=targets.join(hard.select("payment_id"), "payment_id", "left_semi")))


def refund(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Apply refund commands in order to stored payments; one row per payment with an accepted refund."""
    return final_states(refund_transitions(commands, payments), changed_only=True)


def _first_by_seq(commands: DataFrame, fields: list[str]) -> DataFrame:
    """The lowest-``seq`` command per payment; ``min_by`` aggregates partially, so a hot key is cheap."""
    first = commands.groupBy("payment_id").agg(F.min_by(F.struct("seq", *fields), F.col("seq")).alias("c"))
    return first.select("payment_id", *[F.col(f"c.{c}").alias(c) for c in ["seq", *fields]])


def _new_payment_rows(first: DataFrame, captured: bool) -> DataFrame:
    """New payment rows, carrying the creating command's ``seq`` and ``source_txid``."""
    amount = F.col("amount_cents")
    bps = F.col("fee_bps") if captured else F.lit(0)
    captured_cents = amount if captured else F.lit(0).cast("long")
    fee = fee_due(captured_cents, F.lit(0), bps)
    return first.select(
        "payment_id", "merchant_id", "amount_cents", bps.cast("int").alias("fee_bps"), fee.alias("fee_cents"),
        (captured_cents - fee).alias("merchant_net_cents"),
        F.lit("CAPTURED" if captured else "AUTHORIZED").alias("status"), captured_cents.alias("captured_cents"),
        F.lit(0).cast("long").alias("refunded_cents"), "code_version", "config_version",
        F.lit(0).cast("long").alias("row_version"), F.col("ts").alias("updated_at"), "seq", "source_txid")


def as_transitions(rows: DataFrame, command: str) -> DataFrame:
    """Payment rows a bulk command wrote, shaped as accepted commands of the fold.

    The fold's ledger and outbox projections then apply unchanged, so the bulk paths post
    the same legs and events, with the same ids, as a replay of the same commands.
    """
    return rows.select(
        F.lit("command").alias("kind"), "payment_id", "seq", F.lit(command).alias("command"),
        F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("reason"),
        F.col("amount_cents").alias("command_amount_cents"), F.lit(0).cast("long").alias("fee_before_cents"),
        "source_txid", F.col("updated_at").alias("ts"), F.lit(True).alias("changed"),
        *[F.col(name).cast(dtype).alias(name) for name, dtype in STATE_FIELDS])


def final_of(moves: DataFrame) -> DataFrame:
    """The payment rows of transitions that hold one accepted command per payment."""
    return moves.select(*PAYMENT_COLUMNS)


def authorize_moves(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """New ``AUTHORIZED`` payments as accepted transitions: the first valid authorization of each new id."""
    valid = commands.filter((F.col("command") == "AUTHORIZE") & (F.col("amount_cents") > 0)
                            & F.col("merchant_id").isNotNull())
    first = _first_by_seq(valid, ["merchant_id", "amount_cents", "code_version", "config_version",
                                  "source_txid", "ts"])
    fresh = first.join(payments.select("payment_id"), "payment_id", "left_anti")
    return as_transitions(_new_payment_rows(fresh, captured=False), "AUTHORIZE")


def authorize(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """New ``AUTHORIZED`` payments: the first valid authorization of each id not stored yet."""
    return final_of(authorize_moves(commands, payments))


def capture_direct_moves(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """New priced ``CAPTURED`` payments as accepted transitions, from the first valid direct capture."""
    valid = commands.filter((F.col("command") == "DIRECT_CAPTURE") & (F.col("amount_cents") > 0)
                            & F.col("merchant_id").isNotNull() & bps_valid(F.col("fee_bps")))
    first = _first_by_seq(valid, ["merchant_id", "amount_cents", "fee_bps", "code_version", "config_version",
                                  "source_txid", "ts"])
    fresh = first.join(payments.select("payment_id"), "payment_id", "left_anti")
    return as_transitions(_new_payment_rows(fresh, captured=True), "DIRECT_CAPTURE")


def capture_direct(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """New priced ``CAPTURED`` payments from the first valid direct capture of each new id."""
    return final_of(capture_direct_moves(commands, payments))


def capture_authorized_moves(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Stored ``AUTHORIZED`` payments captured in full at the first capture command's rate, as transitions."""
    first = _first_by_seq(commands.filter(F.col("command") == "CAPTURE"),
                          ["fee_bps", "code_version", "config_version", "source_txid", "ts"])
    # Copies are identical, so filtering before de-duplicating is the same and reaches the scan.
    authorized = distinct_payments(payments.filter(F.col("status") == "AUTHORIZED").select(
        "payment_id", "merchant_id", "amount_cents", "row_version"))
    joined = authorized.join(first, "payment_id").filter(bps_valid(F.col("fee_bps")))
    fee = fee_due(F.col("amount_cents"), F.lit(0), F.col("fee_bps"))
    captured = joined.select(
        "payment_id", "merchant_id", "amount_cents", "fee_bps", fee.alias("fee_cents"),
        (F.col("amount_cents") - fee).alias("merchant_net_cents"), F.lit("CAPTURED").alias("status"),
        F.col("amount_cents").alias("captured_cents"), F.lit(0).cast("long").alias("refunded_cents"),
        "code_version", "config_version", (F.col("row_version") + 1).alias("row_version"),
        F.col("ts").alias("updated_at"), "seq", "source_txid")
    return as_transitions(captured, "CAPTURE")


def capture_authorized(commands: DataFrame, payments: DataFrame) -> DataFrame:
    """Capture stored ``AUTHORIZED`` payments in full at the first capture command's rate."""
    return final_of(capture_authorized_moves(commands, payments))


_FIRST_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY seq) AS rn FROM payment_commands
           WHERE {where})
"""

AUTHORIZE_SQL = _FIRST_SQL.format(where="command = 'AUTHORIZE' AND amount_cents > 0 AND merchant_id IS NOT NULL") + """
SELECT payment_id, merchant_id, amount_cents, 0 AS fee_bps, CAST(0 AS BIGINT) AS fee_cents,
       CAST(0 AS BIGINT) AS merchant_net_cents, 'AUTHORIZED' AS status, CAST(0 AS BIGINT) AS captured_cents,
       CAST(0 AS BIGINT) AS refunded_cents, code_version, config_version, CAST(0 AS BIGINT) AS row_version,
       ts AS updated_at
FROM f WHERE rn = 1 AND payment_id NOT IN (SELECT payment_id FROM payments)
"""

CAPTURE_DIRECT_SQL = _FIRST_SQL.format(
    where="command = 'DIRECT_CAPTURE' AND amount_cents > 0 AND merchant_id IS NOT NULL "
          "AND fee_bps BETWEEN 0 AND 10000") + """
SELECT payment_id, merchant_id, amount_cents, fee_bps,
       CAST((amount_cents * fee_bps + 5000) // 10000 AS BIGINT) AS fee_cents,
       CAST(amount_cents - (amount_cents * fee_bps + 5000) // 10000 AS BIGINT) AS merchant_net_cents,
       'CAPTURED' AS status, amount_cents AS captured_cents, CAST(0 AS BIGINT) AS refunded_cents, code_version,
       config_version, CAST(0 AS BIGINT) AS row_version, ts AS updated_at
FROM f WHERE rn = 1 AND payment_id NOT IN (SELECT payment_id FROM payments)
"""

CAPTURE_AUTHORIZED_SQL = _FIRST_SQL.format(where="command = 'CAPTURE'") + """
SELECT p.payment_id, p.merchant_id, p.amount_cents, f.fee_bps,
       CAST((p.amount_cents * f.fee_bps + 5000) // 10000 AS BIGINT) AS fee_cents,
       CAST(p.amount_cents - (p.amount_cents * f.fee_bps + 5000) // 10000 AS BIGINT) AS merchant_net_cents,
       'CAPTURED' AS status, p.amount_cents AS captured_cents, CAST(0 AS BIGINT) AS refunded_cents, f.code_version,
       f.config_version, p.row_version + 1 AS row_version, f.ts AS updated_at
FROM (SELECT DISTINCT payment_id, merchant_id, amount_cents, row_version, status FROM payments) p
JOIN f ON f.payment_id = p.payment_id AND f.rn = 1
WHERE p.status = 'AUTHORIZED' AND f.fee_bps BETWEEN 0 AND 10000
"""
