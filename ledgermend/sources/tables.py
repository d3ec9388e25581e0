"""Table folders: one Parquet dataset per table, plus the folders that runs append."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ledgermend.schemas import TABLE_SCHEMAS

SUCCESS_MARKER = "_SUCCESS"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """A dataset folder counts only once its writer left the success marker."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    hpath, fs = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().toString()) for status in fs.listStatus(hpath) if status.isDirectory())


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` whose write finished; half-written ones are ignored."""
    return [child for child in list_children(spark, path) if committed(spark, child)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (reports, markers); refuses to replace an existing one."""
    hpath, fs = _jvm_path(spark, path)
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    write_text(spark, path, json.dumps(document, sort_keys=True, default=str, indent=2))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(table_path(data_dir, name))


def read_many(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Union of datasets of one table's layout, such as a base table and its appends."""
    schema = TABLE_SCHEMAS[name]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


class Tables:
    """The tables of one folder, read lazily; ``overrides`` swaps in derived versions."""

    def __init__(self, spark: SparkSession, data_dir: str, **overrides: DataFrame):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.data_dir, **merged)
