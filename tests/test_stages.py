"""Stage tables, review files and the streaming upsert survive reruns and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from casebook.plans import reporting
from casebook.sources.snapshots import snapshot_register
from casebook.sources.storage import committed_attempts, new_attempt
from casebook.streaming.upsert import gather_changes, latest_changes, latest_per_identity, register_upsert_stream
from casebook.sources.tables import Tables


def test_snapshot_reused_and_never_doubled(spark, tiny_dir, scratch):
    first = snapshot_register(spark, tiny_dir, run_key="reg_test", root=scratch)
    source = Tables(spark, tiny_dir).case_register
    assert first.count() == source.count()
    assert first.select("src_row").distinct().count() == source.count()
    again = snapshot_register(spark, tiny_dir, run_key="reg_test", root=scratch)
    assert sorted(r["src_row"] for r in again.collect()) == sorted(r["src_row"] for r in first.collect())
    assert len(committed_attempts(spark, f"{scratch}/reg_test/raw_register")) == 1


def test_snapshot_ignores_stopped_attempt(spark, tiny_dir, scratch):
    parent = f"{scratch}/reg_stopped/raw_register"
    # A stopped run: data files written but never committed (no success marker).
    partial = new_attempt(parent)
    spark.range(5).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    out = snapshot_register(spark, tiny_dir, run_key="reg_stopped", root=scratch)
    assert out.count() == Tables(spark, tiny_dir).case_register.count()
    assert partial not in [p.replace("file:", "") for p in committed_attempts(spark, parent)]


def test_snapshot_types_year(spark, tiny_dir, scratch):
    out = snapshot_register(spark, tiny_dir, run_key="reg_years", root=scratch)
    bad = out.filter(F.col("reg_year_int").isNotNull()
                     & (F.col("reg_year_int") != F.trim(F.col("reg_year")).cast("int")))
    assert bad.count() == 0


def test_stream_upsert_matches_batch_and_restarts(spark, tiny_dir, scratch):
    streamed = register_upsert_stream(spark, tiny_dir, root=scratch)
    batch = latest_per_identity(Tables(spark, tiny_dir).case_register)
    cols = ["year", "tb_id", "src_row", "captured_at", "n_versions"]
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == want
    # A restart finds every file already processed and neither loses nor doubles a line.
    again = register_upsert_stream(spark, tiny_dir, root=scratch)
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == want


def test_stream_upsert_notices_replaced_files(spark, tiny_dir, scratch):
    register = Tables(spark, tiny_dir).case_register
    source, state = f"{scratch}/source", f"{scratch}/state"
    os.makedirs(f"{source}/case_register.parquet")

    def put(name, lines):
        written = new_attempt(scratch)
        lines.coalesce(1).write.parquet(written)
        part = next(f for f in os.listdir(written) if f.startswith("part-"))
        os.replace(os.path.join(written, part), f"{source}/case_register.parquet/{name}.parquet")

    def check(lines, version):
        got = register_upsert_stream(spark, source, root=state)
        assert set(map(tuple, got.collect())) == set(map(tuple, latest_per_identity(lines).collect()))
        assert max(os.listdir(state)) == f"version={version}"

    first, second = register.where("src_row % 2 = 0"), register.where("src_row % 2 = 1")
    put("a", first)
    check(first, 0)
    put("b", second)  # a new file is added to what is there
    check(register, 0)
    gather_changes(spark, f"{state}/version=0", 2)
    assert latest_changes(spark, f"{state}/version=0")[1] == 0
    check(register, 0)
    put("a", register.where("src_row % 4 = 0"))
    check(register.where("src_row % 4 <> 2"), 1)


def test_subtotal_reads_only_what_it_counts(spark, tiny_dir):
    read = " ".join(reporting.composite_level(spark, tiny_dir).inputFiles())
    assert "case_register" in read and "site_codes" not in read


def test_report_cases_are_stored_by_column(spark, tiny_dir, scratch):
    cases = reporting.report_cases(spark, tiny_dir, scratch)
    assert cases.inputFiles() and all(f.endswith(".parquet") and scratch in f for f in cases.inputFiles())
