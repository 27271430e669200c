"""Language identification by compression.

Each language gets a raw-content zstandard dictionary made of sample texts. A
text is compressed once with every dictionary: the language whose dictionary
makes it smallest shares most spelling with it. Case is ignored. A narrow margin
between the best two languages rejects the decision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.samples import held_out, per_label_sample
from casebook.sources.tables import read_table

#: Bounds of the sample the dictionaries are made of: texts, and characters and pieces of a longer text.
TEXTS_PER_LANGUAGE = 200
CHARS_PER_SAMPLE = 1_000
PIECES_PER_SAMPLE = 10
#: A text is compressed in pieces of this many bytes, so that the dictionary, not the text's own past, explains it.
PIECE_BYTES = 2_048
#: Least relative size difference between the best two languages for an accepted decision.
MIN_MARGIN = 0.005
UNDETERMINED = "und"

def learn_dictionaries(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE,
                       chars_per_sample: int = CHARS_PER_SAMPLE) -> dict[str, bytes]:
    """One raw-content dictionary per language of ``labelled`` (doc_id, text, lang).

    The sample is bounded: ``texts_per_language`` texts of each language, and
    about ``chars_per_sample`` characters of each, in pieces spread evenly over a
    longer text. Rows without identifier, text, letters or language teach
    nothing. Languages come back most frequent sample first.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    # Identifiers are sampled first, so that only the chosen texts are ever moved.
    chosen = per_label_sample(usable.select("doc_id", "lang"), "lang", "doc_id", texts_per_language)
    length, piece = F.char_length("text"), chars_per_sample // PIECES_PER_SAMPLE
    spread = F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(PIECES_PER_SAMPLE - 1)),
        lambda i: F.substring(F.col("text"), (1 + i * (length - piece) / (PIECES_PER_SAMPLE - 1)).cast("int"), F.lit(piece))), "\n")
    rows = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select(
        "lang", "doc_id", F.when(length <= chars_per_sample, F.col("text")).otherwise(spread).alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        texts.setdefault(r.lang, []).append(r.text)
    by_size = sorted(texts, key=lambda lang: (-len(texts[lang]), lang))
    return {lang: "\n".join(texts[lang]).lower().encode() for lang in by_size}


def classifier(dictionaries: dict[str, bytes], piece_bytes: int = PIECE_BYTES) -> Callable[[str | None], tuple[str, float]]:
    """A function from a text to its language and the relative margin (0 to 1) over the second best."""
    encoders = []
    for lang, content in dictionaries.items():
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, strategy=zstandard.STRATEGY_GREEDY, min_match=4, write_content_size=0, write_dict_id=0, write_checksum=0)
        encoders.append((lang, zstandard.ZstdCompressor(dict_data=raw, compression_params=settings)))

    def classify(text: str | None) -> tuple[str, float]:
        if not encoders or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.lower().encode("utf-8", "replace")
        pieces = [data[i:i + piece_bytes] for i in range(0, len(data), piece_bytes)]
        sizes = [sum(len(e.compress(p)) for p in pieces) for _, e in encoders]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        rest = [s for i, s in enumerate(sizes) if i != best]
        return encoders[best][0], 1.0 if not rest else (min(rest) - sizes[best]) / min(rest)

    return classify


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with lang_pred, margin and accepted added; a column of those names is replaced.

    Every text is read whole. NULL text and text without a letter get ``und``,
    margin 0 and are not accepted; ties go to the language with more samples
    and are not accepted. With no languages learned, everything is ``und``.
    """
    @F.arrow_udf("struct<lang: string, margin: double>")
    def classify_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = classifier(dictionaries)
        for texts in batches:
            found = [classify(t.as_py()) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()), pa.array([m for _, m in found], pa.float64())],
                names=["lang", "margin"])

    whole = docs.select(F.struct("*").alias("row"), classify_texts("text").alias("found"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "margin", "accepted")]
    return whole.select(*kept, F.col("found.lang").alias("lang_pred"), F.col("found.margin").alias("margin"),
                        ((F.col("found.lang") != UNDETERMINED) & (F.col("found.margin") >= min_margin)).alias("accepted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned without the held-out third of the labels."""
    docs = read_table(spark, folder, "documents")
    dictionaries = learn_dictionaries(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("margin").alias("score"), "accepted")
