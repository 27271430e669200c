"""The filter audit equals running the filters one after another, in every order."""

from __future__ import annotations

from itertools import permutations

import duckdb

from casebook.llm.filter_audit import INTERACTIONS_SQL, audit_filters, document_masks, filter_interactions

SCHEMA = "doc_id long, text string, source string, mask string"


def test_masks_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(250))
    # Made up for the test: one document for each filter, copies, and missing values.
    rows = [(1, long, "s"), (2, long, "t"), (3, long + " $", "s"), (4, long.upper(), None), (5, "same " * 300, "s"), (6, None, "s"), (7, "", "s"),
            (None, long, "s"), (8, " \t" + long.replace(" ", "\n"), "s"), (8, " \t" + long.replace(" ", "\n"), "s")]
    masks = document_masks(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted((m.doc_id or 0, m.part, m["mask"]) for m in masks) == [
        (0, "s", 0), (1, "s", 0), (2, "t", 16), (3, "s", 8), (4, "", 4), (5, "s", 2), (6, "s", 1), (7, "s", 17), (8, "s", 0), (8, "s", 0)]


def test_audit_equals_running_the_filters(spark):
    docs = [(part, mask, mask % 3 == 0, None if mask % 2 else mask % 5 == 0) for part, most in (("a", 8), ("b", 3), ("c", 1)) for mask in range(most) for _ in range(mask + 1)]
    expected, removals = {}, {}
    for part in "abc":
        for order in permutations(range(3)):
            left = [d for d in docs if d[0] == part]
            for step, i in enumerate(order, 1):
                out = [d for d in left if d[1] >> i & 1]
                failing = [d for d in docs if d[0] == part and d[1] >> i & 1]
                left = [d for d in left if d not in out]
                removals[part, i] = removals.get((part, i), 0) + len(out)
                expected[part, "".join("XYZ"[k] for k in order), step] = (
                    i, len(left), len(out), len(failing) - len(out), sum(d[1] == 1 << i for d in failing), sum(d[2] for d in out), sum(bool(d[3]) for d in out))
    got = audit_filters(spark.createDataFrame(docs, "part string, mask int, good boolean, toxic boolean"), "XYZ").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == {key: (*values, removals[key[0], i]) for key, (i, *values) in expected.items()}
    assert len(got) == len(expected)


def test_empty_table(spark):
    empty = document_masks(spark.createDataFrame([], SCHEMA)).selectExpr("*", "true AS good", "true AS toxic")
    assert audit_filters(empty).count() == 0


def test_equals_sql(spark, small_dir):
    tables = duckdb.connect()
    for name in ("documents", "labels"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    assert set(map(tuple, filter_interactions(spark, small_dir).collect())) == set(tables.execute(INTERACTIONS_SQL).fetchall())
