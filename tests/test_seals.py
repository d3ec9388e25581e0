"""Seals of the audit history: what changes them, and what a later call says about it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgermend import commands
from ledgermend.operators import seals


def sealed(frame):
    return {r.day: (r.entries, r.seal) for r in seals.daily_seals(frame).collect()}


def test_a_change_breaks_its_day_and_all_later_ones(spark, data_root):
    audit = spark.read.parquet(f"{data_root}/sf0.01/audit_log.parquet")
    before = sealed(audit)
    days = sorted(before)
    assert sum(n for n, _ in before.values()) == audit.count() and len(days) > 2
    assert sealed(audit.repartition(5).orderBy(F.desc("audit_id"))) == before
    chosen = audit.filter(F.to_date("created_at") == F.lit(days[1])).orderBy("audit_id").first().audit_id
    one = F.col("audit_id") == chosen
    changes = [audit.withColumn("details", F.when(one, F.concat("details", F.lit(" "))).otherwise(F.col("details"))),
               audit.withColumn("worker_id", F.when(one, F.when(F.col("worker_id").isNull(), "")).otherwise(F.col("worker_id"))),
               audit.filter(~one), audit.unionByName(audit.filter(one))]
    for changed in changes:
        after = sealed(changed)
        assert after[days[0]] == before[days[0]]
        assert all(after.get(d, (0, ""))[1] != before[d][1] for d in days[1:])


def test_a_later_call_names_the_first_broken_day(spark, data_root, tmp_path):
    audit = spark.read.parquet(f"{data_root}/sf0.01/audit_log.parquet")
    days = sorted(sealed(audit))

    def store(name, frame):
        frame.coalesce(1).write.parquet(f"{tmp_path}/{name}/audit_log.parquet")
        return f"{tmp_path}/{name}"

    on = F.to_date("created_at")
    work = str(tmp_path / "seals-only")

    def seal(folder):
        return commands.audit_seal(spark, folder, work_dir=work)

    first = store("first", audit.filter(on < F.lit(days[-1])))
    assert seal(first).count() == len(days) - 1
    # The last sealed day may grow, and days may follow.
    grown = audit.unionByName(audit.filter(on == F.lit(days[-2])).limit(1))
    assert seal(store("grown", grown)).columns == ["day", "entries", "seal"]
    with pytest.raises(seals.BrokenSeal, match=str(days[1])):
        seal(store("broken", grown.filter(on != F.lit(days[1]))))
