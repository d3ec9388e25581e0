"""Table layouts, image structs and the enumerations the rules refer to."""

from __future__ import annotations

from pyspark.sql import types as T

# Payment statuses, item states and job statuses as the stored tables spell them.
PAYMENT_STATUSES = ("AUTHORIZED", "CAPTURED", "PARTIALLY_REFUNDED", "REFUNDED")
ITEM_STATES = ("PENDING", "APPLYING", "APPLIED", "CONFLICT", "ROLLED_BACK", "FAILED")
JOB_STATUSES = ("PLANNED", "RUNNING", "COMPLETED", "COMPLETED_WITH_CONFLICTS", "FAILED", "ROLLED_BACK")
ACCOUNTS = ("CUSTOMER", "MERCHANT", "PLATFORM_FEE")
ENTRY_KINDS = ("CAPTURE", "REFUND", "REPAIR", "ROLLBACK")
COMMANDS = ("AUTHORIZE", "CAPTURE", "DIRECT_CAPTURE", "REFUND")
EVENT_TYPES = ("PAYMENT_AUTHORIZED", "PAYMENT_CAPTURED", "PAYMENT_REFUNDED")
UNFINISHED_STATES = ("PENDING", "APPLYING")
FINISHED_STATES = ("APPLIED", "CONFLICT", "ROLLED_BACK")

CONFLICT_ERROR = "row version changed"
ROLLBACK_ERROR = "postcondition failed"

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("fee_bps", T.IntegerType()),
    T.StructField("fee_cents", T.LongType()),
    T.StructField("merchant_net_cents", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("captured_cents", T.LongType()),
    T.StructField("refunded_cents", T.LongType()),
    T.StructField("code_version", T.StringType()),
    T.StructField("config_version", T.StringType()),
    T.StructField("row_version", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])
PAYMENT_COLUMNS = tuple(PAYMENTS.fieldNames())

LEDGER = T.StructType([
    T.StructField("entry_id", T.StringType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("entry_kind", T.StringType()),
    T.StructField("repair_job_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

OUTBOX = T.StructType([
    T.StructField("sequence_id", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("aggregate_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("source_txid", T.LongType()),
    T.StructField("code_version", T.StringType()),
    T.StructField("config_version", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("published_at", T.TimestampType()),
])

CDC_RECORDS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

LINEAGE = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("record_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("source_txid", T.LongType()),
    T.StructField("code_version", T.StringType()),
    T.StructField("config_version", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
])
LINEAGE_COLUMNS = tuple(LINEAGE.fieldNames())

COMMANDS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("command", T.StringType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("fee_bps", T.IntegerType()),
    T.StructField("code_version", T.StringType()),
    T.StructField("config_version", T.StringType()),
    T.StructField("source_txid", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

JOBS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("bad_config_version", T.StringType()),
    T.StructField("target_fee_bps", T.IntegerType()),
    T.StructField("plan_hash", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("dry_run", T.BooleanType()),
    T.StructField("affected_count", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
])

# Fields of a payment image, in stored order, with the flat column each one mirrors.
IMAGE_FIELDS = (
    ("paymentId", "payment_id", T.StringType()),
    ("amountCents", "amount_cents", T.LongType()),
    ("feeBps", "fee_bps", T.IntegerType()),
    ("feeCents", "fee_cents", T.LongType()),
    ("capturedCents", "captured_cents", T.LongType()),
    ("refundedCents", "refunded_cents", T.LongType()),
    ("merchantNetCents", "merchant_net_cents", T.LongType()),
    ("status", "status", T.StringType()),
    ("codeVersion", "code_version", T.StringType()),
    ("configVersion", "config_version", T.StringType()),
    ("rowVersion", "row_version", T.LongType()),
)
IMAGE = T.StructType([T.StructField(name, dtype) for name, _, dtype in IMAGE_FIELDS])
# Image fields shown as before_/after_ columns; the payment id is the row key instead.
IMAGE_VALUE_FIELDS = IMAGE_FIELDS[1:]

ITEMS = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("repair_key", T.StringType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("expected_row_version", T.LongType()),
    T.StructField("before_image", IMAGE),
    T.StructField("after_image", IMAGE),
    T.StructField("state", T.StringType()),
    T.StructField("attempt_count", T.IntegerType()),
    T.StructField("worker_id", T.StringType()),
    T.StructField("claimed_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])
ITEM_COLUMNS = tuple(ITEMS.fieldNames())

AUDIT = T.StructType([
    T.StructField("audit_id", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("payment_id", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("worker_id", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

LATENCY = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("phase", T.StringType()),
    T.StructField("nanos", T.LongType()),
    T.StructField("sampled_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "payments": PAYMENTS,
    "ledger_entries": LEDGER,
    "outbox_events": OUTBOX,
    "cdc_records": CDC_RECORDS,
    "record_lineage": LINEAGE,
    "payment_commands": COMMANDS_SCHEMA,
    "repair_jobs": JOBS,
    "repair_items": ITEMS,
    "audit_log": AUDIT,
    "latency_samples": LATENCY,
}
