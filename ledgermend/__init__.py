"""Find and correct corrupted payment and ledger records with Spark.

The library turns change events into deduplicated lineage, traces rows to the code and
configuration version that wrote them, builds fingerprinted before/after repair plans,
applies them under row-version checks with balancing ledger legs and rollback, resumes
interrupted runs, and reports invariants and audit history. Every operator is a function
from DataFrames to DataFrames; :mod:`ledgermend.commands` runs them over a folder of tables.
"""

__version__ = "0.1.0"
