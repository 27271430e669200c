"""Count the tokens of whole texts by merging many words at once.

Texts are split at spaces and line ends, and every word not met before joins a batch. The
batch lies in one numpy array, one symbol per byte. In each round every word
merges its lowest-ranked pair of neighbours, wherever the pair stands, until no
pair of the vocabulary is left; the symbols that remain are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from casebook.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048
#: Characters of remembered words after which a task starts afresh, and of texts counted at a time.
REMEMBERED_CHARACTERS = 1 << 24
SLICE_CHARACTERS = 1 << 21
#: Runs without white space. The four separators of ASCII are none for the vocabulary, though Python counts them so.
SOLID = re.compile(r"[\S\x1c-\x1f]+")
NO_PAIR = np.iinfo(np.int64).max


class TokenCounter:
    """Token counts under a byte-level BPE vocabulary with word ends, equal to those of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        library = Tokenizer.from_file(path)
        self.normalise, self.split_words = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        # Added tokens stand for themselves wherever a text holds them.
        self.added = re.compile("|".join(re.escape(t["content"]) for t in model["added_tokens"]) or r"(?!)")
        ids, ending = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        letters = [token for token in ids if len(token) == 1]
        self.inner, self.last = np.zeros((2, max(map(ord, letters)) + 1), dtype=np.int64)
        for letter in letters:
            self.inner[ord(letter)], self.last[ord(letter)] = ids[letter], ids[letter + ending]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["model"]["merges"]]
        left, right, made = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], dtype=np.int64).T
        self.tokens = max(ids.values()) + 1
        earliest = np.full(self.tokens, len(merges))
        np.minimum.at(earliest, np.concatenate([left, right]), np.tile(np.arange(len(merges)), 2))
        if (earliest[made] < np.arange(len(merges))).any():
            raise ValueError("a pair of this vocabulary ranks before a merge that makes one of its symbols")
        self.ranks = np.argsort(left * self.tokens + right)
        self.pairs, self.made = (left * self.tokens + right)[self.ranks], made
        self.known: dict[str, int] = {}
        self.characters = 0

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or ``NO_PAIR``."""
        pairs = left * self.tokens + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NO_PAIR)

    def surviving_symbols(self, words: list[str]) -> np.ndarray:
        """How many symbols each word keeps once no pair can be merged. Words hold one character per byte."""
        counts = np.array([len(word) for word in words], dtype=np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4")
        symbols, word = self.inner[codes], np.repeat(np.arange(len(words)), counts)
        ends = np.cumsum(counts) - 1
        symbols[ends] = self.last[codes[ends]]
        ranks = np.full(len(symbols), NO_PAIR)
        ranks[:-1] = np.where(word[1:] == word[:-1], self.rank(symbols[:-1], symbols[1:]), NO_PAIR)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            merged = np.flatnonzero((ranks == lowest) & (lowest != NO_PAIR))
            # In a run like "aaaa" the pairs overlap: every second one counts.
            run = np.flatnonzero(np.diff(merged, prepend=-2) != 1)
            merged = merged[(np.arange(len(merged)) - np.repeat(run, np.diff(run, append=len(merged)))) % 2 == 0]
            symbols[merged] = self.made[ranks[merged]]
            np.subtract.at(counts, word[merged], 1)
            keep = lowest != NO_PAIR
            keep[merged + 1] = False
            changed = np.zeros(len(symbols), dtype=bool)
            changed[merged] = True
            changed[np.maximum(merged - 1, 0)] = True
            # A symbol that lost its right neighbour has a new one, so the pair before a merge changes by two places.
            changed[np.maximum(merged - 2, 0)] = True
            symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], np.flatnonzero(changed[keep])
            after = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = np.where((after > changed) & (word[after] == word[changed]), self.rank(symbols[changed], symbols[after]), NO_PAIR)
        return counts

    def pieces(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The vocabulary's split of words that hold no white space, in one call, and the place of each piece's word."""
        joined = self.normalise(" ".join(words))
        found, spans = zip(*self.split_words(joined), strict=True)
        spaces = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), dtype="<u4") == ord(" "))
        return list(found), np.searchsorted(spaces, np.array(spans)[:, 0])

    def _learn(self, new: list[str]) -> None:
        totals, parts, owners = np.zeros(len(new), dtype=np.int64), [], []
        for i, word in enumerate(new):
            between = self.added.split(word) if self.added.search(word) else [word]
            totals[i] = len(between) - 1
            solid = [part for text in between for part in ([text] if text.split() == [text] else SOLID.findall(text))]
            parts += solid
            owners += [i] * len(solid)
        if parts:
            pieces, of_part = self.pieces(parts)
            np.add.at(totals, np.array(owners)[of_part], self.surviving_symbols(pieces))
        self.known.update(zip(new, totals.tolist(), strict=True))
        self.characters += sum(map(len, new))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. No token crosses white space, so a text's tokens are those of its words."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.known, self.characters = {}, 0
        words = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(list({word for of_text in words for word in of_text} - self.known.keys()))
        return [sum(map(self.known.__getitem__, of_text)) for of_text in words]


def token_counter(vocabulary: str | None = None) -> Callable[..., Column]:
    """A column function that counts the tokens of texts; NULL counts as empty.

    ``vocabulary`` is the path of the vocabulary's file on every executor, by
    default that of ``VOCABULARY_FILE`` in the folder TOKENIZER_DIR names.
    """

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        for batch in batches:
            counts, held, characters = [], [], 0
            for text in batch:
                held.append(text.as_py() or "")
                characters += len(held[-1])
                if characters > SLICE_CHARACTERS:
                    counts += counter.count(held)
                    held, characters = [], 0
            yield pa.array(counts + counter.count(held), pa.int64())

    return count


def count_tokens(docs: DataFrame, vocabulary: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of each whole ``text``.

    NULL and empty texts have no bytes and no tokens. Rows that repeat are
    counted each by itself. Columns of ``docs`` with these names are replaced.
    """
    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "n_tokens": token_counter(vocabulary)("text"),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
