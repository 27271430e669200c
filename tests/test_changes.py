"""Changes between register snapshots, on small tables with their awkward cases."""

from __future__ import annotations

from casebook.operators import changes


def test_last_snapshots(spark):
    files = [(1, "/a/Reg - 230101.xlsx"), (2, "/a/Reg - 240101.xlsx"), (3, "/a/B 240101.xlsx"), (4, "/a/Reg - 250101.xlsx"), (5, "/a/Reg - 250101.xlsx"),
             (6, "/a/Reg.xlsx"), (7, "/a/Reg 259999.xlsx"), (8, "/b/Reg 250101.xlsx"), (9, "/b/old/Reg 240101.xlsx")]
    got = changes.last_snapshots(spark.createDataFrame(files, "file_id long, path string")).collect()
    assert set(map(tuple, got)) == {("/a/", 4, True), ("/a/", 3, False)}


def test_line_changes(spark):
    old, new = False, True
    lines = [(old, "same", "Ana", "1"), (new, "same", " ana ", "1"), (old, "edit", "Ana", None), (new, "edit", "Anna", "2"),
             (new, "add", "x", None), (old, "gone", "x", None), (old, "twice", "x", None), (new, "twice", "x", None), (new, "twice", "y", None)]
    df = spark.createDataFrame([("r", 2001, *line) for line in lines], "register string, reg_year int, newer boolean, tb_id string, name string, age string")
    assert {tuple(r)[2:] for r in changes.line_changes(df, ["name", "age"]).collect()} == {
        ("edit", "changed", "name", "Ana", "Anna"), ("edit", "changed", "age", None, "2"), ("add", "added", None, None, None),
        ("gone", "removed", None, None, None), ("twice", "ambiguous", None, None, None)}
