"""How much each quality filter removes, in every order in which the filters can run.

A document fails some of the filters, which its mask records with one bit each.
Documents of one part and mask behave alike, so they are counted once, and a
recursive query then works on masks alone: it extends every prefix of filters
by each unused one and says what the new filter does to each mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casebook.sources.storage import materialise
from casebook.sources.tables import read_table

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
WORD_BREAK = r"[ \x09-\x0D]+"
#: Names of the five filters. Bit i of a mask belongs to letter i.
LETTERS = "ABCDE"

#: One row per prefix of filters and mask. ``applied`` holds the bits of the prefix, ``bit`` that of its last filter.
PREFIXES = """
WITH RECURSIVE prefixes (prefix, applied, bit, step, mask) AS (
    SELECT '', 0, 0, 0, mask FROM {masks}
    UNION ALL
    SELECT prefix || letter, applied | letter_bit, letter_bit, step + 1, mask
    FROM prefixes JOIN {filters} ON applied & letter_bit = 0
)
SELECT prefix, step, mask,
       mask & applied = 0 AS kept,
       mask & applied = bit AS removed,
       mask & bit = bit AND mask & applied <> bit AS redundant,
       mask = bit AS only
FROM prefixes
WHERE step > 0
"""

#: What ``filter_interactions`` returns, worked out document by document and order by order.
INTERACTIONS_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT d.doc_id, d.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic, map {
        'A': len(words) < 200,
        'B': 100 * len(list_distinct(words)) < 50 * len(words),
        'C': 100 * len(regexp_replace(text, '[^A-Z]+', '', 'g')) > 2 * len(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS fails
    FROM words d LEFT JOIN labels l USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), firsts AS (
    SELECT f.*, o.filter_order, s.step, substr(o.filter_order, s.step::INT, 1) AS letter,
           coalesce(list_position(list_transform(string_split(o.filter_order, ''), lambda x: fails[x]), true), 6) AS first_failure
    FROM failures f, orders o, range(1, 6) s(step)
), steps AS (
    SELECT part, filter_order, step::INT AS step, letter,
           count(*) FILTER (first_failure > step) AS kept,
           count(*) FILTER (first_failure = step) AS removed,
           count(*) FILTER (first_failure < step AND fails[letter]) AS redundant,
           count(*) FILTER (fails[letter] AND len(list_filter(map_values(fails), lambda x: x)) = 1) AS unique_fails,
           count(*) FILTER (first_failure = step AND good) AS good_lost,
           count(*) FILTER (first_failure = step AND toxic) AS toxic_lost
    FROM firsts
    GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM steps
"""


def failed_filters(text: Column) -> Column:
    """The mask of the first four filters: few words, few different words, many capitals, or a symbol."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    tests = [
        F.size(words) < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.char_length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests)), F.lit(0))


def document_masks(docs: DataFrame) -> DataFrame:
    """doc_id, part (the source) and mask of every document of ``docs`` (doc_id, text, source).

    The fifth filter fails documents whose text a smaller doc_id has too. Only
    the smallest doc_id of each text is looked up, by doc_id, so a text that
    fills a third of the corpus makes no large group. NULL texts are empty and
    equal, a NULL source is the empty string, and rows without a doc_id are
    never copies.
    """
    text = F.coalesce("text", F.lit(""))
    docs = materialise(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed_filters(text).alias("mask"),
                                   F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")))
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    mask = F.col("mask").bitwiseOR(F.when(copy, 1 << LETTERS.index("E")).otherwise(0))
    return docs.join(firsts.dropna(), "doc_id", "left").select("doc_id", "part", mask.alias("mask"))


def audit_filters(masks: DataFrame, letters: str = LETTERS) -> DataFrame:
    """One row per part, order of all filters, and step, with what the step's filter does in that place.

    ``masks`` has a row per document: part, mask, and whether it is good and
    toxic (NULL: no). ``kept`` documents pass all filters so far; ``removed``
    ones fail here first; ``redundant`` ones fail here too but are gone already;
    ``unique_fails`` fail no other filter. ``shapley`` sums what the filter
    removes over all orders. At most six filters can be audited. An empty table
    gives no rows.
    """
    if len(letters) > 6:
        raise ValueError("at most six filters can be audited in every order")
    spark = masks.sparkSession
    cells = materialise(masks.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))
    filters = spark.range(len(letters)).select(
        F.substring(F.lit(letters), F.col("id").cast("int") + 1, F.lit(1)).alias("letter"), F.expr("shiftleft(1, int(id))").alias("letter_bit"))
    prefixes = materialise(spark.sql(PREFIXES, masks=cells.select("mask").distinct(), filters=filters))

    def total(count: str, flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col(count)).otherwise(0))

    steps = cells.join(prefixes, "mask").groupBy("part", "prefix").agg(
        total("n", "kept").alias("kept"), total("n", "removed").alias("removed"), total("n", "redundant").alias("redundant"),
        total("n", "only").alias("unique_fails"), total("good", "removed").alias("good_lost"), total("toxic", "removed").alias("toxic_lost"))
    orders = prefixes.where(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct().select(
        "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    orders = orders.withColumn("prefix", F.substring("filter_order", F.lit(1), F.col("step")))
    same_filter = Window.partitionBy("part", F.substring("prefix", -1, 1))
    # A row for each of at most 6! orders and their steps: small enough to broadcast, whatever the corpus.
    return steps.join(F.broadcast(orders), "prefix").withColumn("shapley", F.sum("removed").over(same_filter)).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents of each source, with the good and toxic documents each step loses.

    A document counts as good or toxic if any of its labels says so.
    """
    masks = document_masks(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(masks.join(labels, "doc_id", "left"))
