"""Read the stored tables in DuckDB and compare results without regard to order."""

from __future__ import annotations

import datetime

import duckdb

TABLES = ("payments", "ledger_entries", "outbox_events", "cdc_records", "record_lineage", "payment_commands",
          "repair_jobs", "repair_items", "audit_log", "latency_samples")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``folder`` as a view of its name."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con


def rows_of(frame, columns=None):
    """Sorted list of row tuples, timestamps as naive UTC, for order-free comparison."""
    import pandas as pd

    pdf = frame.toPandas() if hasattr(frame, "toPandas") else frame
    if columns is not None:
        pdf = pdf[list(columns)]
    for c in pdf.columns:
        if pdf[c].map(type).eq(datetime.date).any():
            pdf[c] = pd.to_datetime(pdf[c])
        if str(pdf[c].dtype).startswith("datetime64"):
            col = pd.to_datetime(pdf[c])
            if col.dt.tz is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = col
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return sorted((tuple(r) for r in pdf.itertuples(index=False)), key=repr)
