"""What changed between two snapshots of a register."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.text import norm
from casebook.operators.sheets import snapshot_date


def last_snapshots(files: DataFrame) -> DataFrame:
    """register, file_id and ``newer`` of the two latest snapshots of every register in ``files`` (file_id, path).

    A register is a folder, and its snapshots are dated by their file names.
    Files without a date don't count, and of one date only the smallest path,
    then the smallest file_id. Registers with a single snapshot are left out.
    """
    register = F.regexp_extract("path", r"^(.*/)?", 0)
    dated = files.select(register.alias("register"), snapshot_date("path").alias("date"), "path", "file_id").where("date is not null")
    one = dated.groupBy("register", "date").agg(F.min(F.struct("path", "file_id")).alias("file"))
    place = F.row_number().over(Window.partitionBy("register").orderBy(F.desc("date")))
    both = F.count("*").over(Window.partitionBy("register")) > 1
    return one.select("register", F.col("file.file_id").alias("file_id"), place.alias("_place"), both.alias("_both")).where(
        "_both and _place <= 2").select("register", "file_id", (F.col("_place") == 1).alias("newer"))


def line_changes(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Lines added to, removed from or changed in each register, and fields of changed lines with both values.

    ``lines`` holds both snapshots: register, ``newer``, tb_id, reg_year and the
    fields. A tb_id on several lines of a snapshot is 'ambiguous'. Values that
    differ only in case or white space are the same.
    """
    newer, line = F.col("newer"), F.struct(*fields)
    pairs = lines.groupBy("register", "tb_id").agg(
        F.min("reg_year").alias("reg_year"), F.count_if(newer).alias("_n_new"), F.count_if(~newer).alias("_n_old"),
        F.first(F.when(newer, line), ignorenulls=True).alias("_new"), F.first(F.when(~newer, line), ignorenulls=True).alias("_old"))
    change = (F.when((F.col("_n_new") > 1) | (F.col("_n_old") > 1), "ambiguous").when(F.col("_n_old") == 0, "added")
              .when(F.col("_n_new") == 0, "removed").otherwise("changed"))
    edits = F.array_compact(F.array(*[
        F.when(~norm(F.col("_old")[f]).eqNullSafe(norm(F.col("_new")[f])),
               F.struct(F.lit(f).alias("field"), F.col("_old")[f].alias("old_value"), F.col("_new")[f].alias("new_value"))) for f in fields]))
    nothing = F.expr("array(named_struct('field', string(null), 'old_value', string(null), 'new_value', string(null)))")
    found = pairs.withColumn("change", change)
    return found.select("register", "reg_year", "tb_id", "change", F.inline(F.when(F.col("change") == "changed", edits).otherwise(nothing)))
