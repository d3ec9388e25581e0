"""Run a function over the text column of a table, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgermend.session import ship_package

#: Texts handed to a function together; very long texts are handed over alone.
BATCH_CHARS = 2_000_000
#: Most that Spark sends to a Python worker at once. Its usual 10,000 rows can be very large here.
BATCH_ROWS, BATCH_BYTES = 1_000, 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and keep the session's Arrow batches small."""
    ship_package(spark)
    for name, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        spark.conf.set(f"spark.sql.execution.arrow.{name}", str(most))


def text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) pieces of a text column; a null text reads as an empty one."""
    start, chars, texts = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if texts and chars + len(text) > BATCH_CHARS:
            yield start, texts
            start, chars, texts = i, 0, []
        texts.append(text)
        chars += len(text)
    if texts:
        yield start, texts


def map_texts(frame: DataFrame, text: str, added: str, compute: Callable[[list[str]], Iterable[tuple]],
              keep: list[str]) -> DataFrame:
    """``keep`` columns of ``frame`` plus the ``added`` ones (a DDL string) computed from its text.

    ``compute`` takes a list of texts (never null) and gives one tuple per text. A kept column
    whose name clashes with an added one is left out, so the added one stands for itself.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    prepare_workers(frame.sparkSession)
    new = StructType.fromDDL(added)
    names = {field.name.lower() for field in new}
    kept = [c for c in keep if c.lower() not in names]
    schema = StructType([frame.schema[c] for c in kept] + list(new))
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(len(kept))):
                columns = list(zip(*compute(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(start, len(texts)) for i in range(len(kept))]
                    + [pa.array(values, f.type) for values, f in zip(columns, arrow)],
                    names=schema.names)

    return frame.select(*[frame[c] for c in kept], frame[text].cast("string").alias("__text")).mapInArrow(run, schema)
