"""Delete passages that already stand earlier in the corpus.

A passage is repeated when so many words in a row also stand at an earlier
place, wherever lines or sentences begin. To find such windows of words, some
words are marked by their hash, so equal windows are marked alike. A window is
represented by the short word sequence at its first mark. Neighbouring windows
mostly share that mark, so a text becomes a short list of spans, runs of windows
with the same representative. The few windows without a mark stand for
themselves.

Inside a copied passage whole spans agree and are settled by one comparison
with their first place. Only where a passage begins or ends do spans share the
representative and yet differ; there the match is extended window by window.
Each window is looked up by itself, so the parts of a passage may have their
first places in different texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.sources.storage import work_root, write_parquet
from casebook.sources.tables import read_table

#: Shortest passage, in words, that is deleted.
MIN_WORDS = 30
#: Words in the sequence that represents a window.
SEQUENCE_WORDS = 8
WHITE_SPACE = " \t\n\x0b\f\r"


def split_words(text: Column) -> Column:
    """The words of a text with the white space after them, the first also with what stands before it: joined, they give the text back."""
    parts = F.split(F.coalesce(text, F.lit("")), r"(?<=\s)(?=\S)")
    first = F.array(F.array_join(F.slice(parts, 1, 2), ""))
    return F.when(text.rlike(r"^\s"), F.concat(first, F.slice(parts, F.lit(3), F.size(parts)))).otherwise(parts)


def _word_hashes(text: Column) -> Column:
    """A hash of every word of a text, parted by ASCII white space."""
    return F.transform(F.split(F.trim(text, F.lit(WHITE_SPACE)), r"\s+"), lambda word: F.xxhash64(word))


def _run(start: Column, n: Column | int) -> Column:
    """Hash of ``n`` words from ``start``, a place from 0 in the column hashes."""
    return F.xxhash64(F.slice("hashes", start + 1, F.lit(n)))


def find_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """The spans of every text: doc_id, representative (least), hash of all words (whole), first window, window after the last."""
    short = min(SEQUENCE_WORDS, min_words)
    width = min_words - short + 1  # places in a window where a sequence can begin
    rest = (1 << (width // 3).bit_length()) - 1  # one word in 8 is marked where width is 23
    texts = docs.where(F.length("text") >= 2 * min_words - 1).select("doc_id", _word_hashes(F.col("text")).alias("hashes"))
    texts = texts.withColumn("n", F.size("hashes"))

    # The end of the text closes the list, so that windows after the last mark are found like those between two marks.
    marked = F.filter(F.sequence(F.lit(0), F.col("n") - short), lambda at: F.get("hashes", at).bitwiseAND(rest) == 0)
    texts = texts.withColumn("marks", F.when(F.col("n") >= min_words, F.concat(marked, F.array(F.col("n") - short + 1))))
    # The outer forms of explode: for the others Spark first filters by the size of the list, and works the hashes out again for each word.
    marks = texts.select("doc_id", "hashes", "n", "marks", F.posexplode_outer("marks").alias("i", "mark"))
    marks = marks.withColumn("start", F.when(F.col("i") > 0, F.get("marks", F.col("i") - 1) + 1).otherwise(0)).drop("marks", "i")
    # Windows that end before the mark's sequence does hold no mark.
    first = F.col("mark") - width + 1
    starts = F.when(F.col("start") < first, F.sequence("start", first)).otherwise(F.array("start"))
    spans = marks.select("doc_id", "hashes", "n", "mark", F.explode_outer(starts).alias("start"))
    alone = F.col("start") < first
    spans = spans.withColumn("stop", F.when(alone, F.col("start") + 1).otherwise(F.least(F.col("mark"), F.col("n") - min_words) + 1))
    spans = spans.where("start < stop")
    return spans.select("doc_id", F.when(alone, _run(F.col("start"), min_words)).otherwise(_run(F.col("mark"), short)).alias("least"),
                        _run(F.col("start"), F.col("stop") - F.col("start") + (min_words - 1)).alias("whole"), "start", "stop")


def list_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """doc_id, hash and place of every window in the listed ``spans`` (start, stop) of each text; texts without any list NULL."""
    texts = docs.select("doc_id", F.when(F.col("spans").isNotNull(), _word_hashes(F.col("text"))).alias("hashes"), "spans")
    spans = texts.select("doc_id", "hashes", F.explode_outer("spans").alias("span"))
    windows = spans.select("doc_id", "hashes", F.explode_outer(F.sequence("span.start", F.col("span.stop") - 1)).alias("start"))
    return windows.where("start is not null").select("doc_id", _run(F.col("start"), min_words).alias("window"), "start")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again, so that Spark knows its size when it picks a join."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_parquet(df, f"{work_root(spark)}/repeated_lines/{name}"))


def _is_later(key: list[str]) -> Column:
    """Whether the key of a row also stands at an earlier place. Rows that share a place are not later than each other."""
    return F.rank().over(Window.partitionBy(*key).orderBy("doc_id", "start")) > 1


def repeated_windows(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, start and stop: windows of ``min_words`` words that begin from start up to before stop (places from 0) stand earlier.

    Earlier means in a document of smaller doc_id, or above in the same one.
    Documents without such windows are left out; ranges do not overlap unless a
    doc_id is repeated.
    """
    docs = docs.select("doc_id", "text")
    # One shuffle and one sort serve both questions: does a span stand earlier, and do others share its representative but differ?
    spans = find_spans(docs.where("doc_id is not null"), min_words).repartition("least").sortWithinPartitions("least", "whole", "doc_id", "start")
    alike = Window.partitionBy("least")
    spans = spans.withColumn("n", F.count("*").over(alike)).withColumn("differ", F.min("whole").over(alike) != F.max("whole").over(alike))
    spans = spans.where("n > 1").withColumn("later", _is_later(["least", "whole"]))
    spans = _stored(spans.where("later or differ").select("doc_id", "start", "stop", "later"), "spans")

    # Where spans differ, the first place of each is enough to compare their windows.
    edges = spans.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    windows = list_windows(docs.join(edges, "doc_id", "left"), min_words).withColumn("later", _is_later(["window"]))
    return spans.where("later").select("doc_id", "start", "stop").union(
        windows.where("later").select("doc_id", "start", F.col("start") + 1))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages cut out of text, and n_removed, the number of words cut.

    The first place of a passage stays. A text with nothing to cut is unchanged,
    NULL included; a text that only repeats becomes empty. Documents with a
    NULL doc_id are left as they are. Rows that share a doc_id are treated as
    one place, and cut alike. A column n_removed is replaced.
    """
    runs = repeated_windows(docs, min_words).select(
        F.col("doc_id").alias("of"), F.col("start").cast("int").alias("from"), (F.col("stop") + min_words - 1).cast("int").alias("to"))
    # Windows that overlap or touch form one cut, from the first one's start to the last one's end.
    above = Window.partitionBy("of").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("from") > F.max("to").over(above), F.lit(True))
    so_far = Window.partitionBy("of").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, 0)
    runs = runs.withColumn("apart", apart.cast("int")).withColumn("cut", F.sum("apart").over(so_far))
    cuts = runs.groupBy("of", "cut").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    cuts = cuts.groupBy("of").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("cuts"))
    cuts = cuts.select("of", "cuts.from", "cuts.to")

    kept = [c for c in docs.columns if c != "n_removed"]
    joined = docs.select(*kept).alias("docs").join(cuts.alias("cuts"), F.col("docs.doc_id") == F.col("cuts.of"), "left")
    joined = joined.select(F.struct("docs.*").alias("row"), "cuts.*")
    joined = joined.withColumn("words", F.when(F.col("of").isNotNull(), split_words(F.col("row.text"))))
    parts = F.zip_with(F.concat(F.array(F.lit(0)), "to"), F.concat("from", F.array(F.size("words"))), lambda a, b: F.array_join(
        F.slice("words", a + 1, F.greatest(b - a, F.lit(0))), ""))
    text = F.when(F.col("of").isNull(), F.col("row.text")).otherwise(F.array_join(parts, ""))
    removed = F.aggregate(F.zip_with("from", "to", lambda a, b: b - a), F.lit(0), lambda n, words: n + words)
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in kept],
                         F.coalesce(removed, F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand earlier."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
