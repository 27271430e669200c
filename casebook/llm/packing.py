"""Pack tokenised documents, in order, into training sequences of a fixed length.

The documents of an input partition form one token stream. Dynamic programming
chooses where to cut it: every stretch between two cuts fits one sequence, and
the sum of padding and of penalties for cutting inside documents is smallest.
Cuts lie at document ends or sentence ends, and inside a sentence only where it
is too long to leave a choice.
"""

from __future__ import annotations

import base64
import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.tables import read_table

SEQUENCE_TOKENS = 2_048
END_OF_DOCUMENT = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Names the vocabulary's special tokens, which stand for themselves wherever a text holds them.
VOCABULARY_FILE = "byte_bpe_50k.json"
#: How the vocabulary's byte-pair encoding splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Padding tokens that a cut at a sentence end, or inside a sentence, must save.
SENTENCE_PENALTY = 4
INNER_PENALTY = 24
#: Longest stretch without a possible cut, and tokens packed at a time.
LONGEST_STRETCH = 64
BLOCK_TOKENS = 1 << 20
REMEMBERED_WORDS = 400_000

PIECES = ("doc_id {key}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


class Encoder(dict):
    """Texts to little-endian 32-bit token ids. Encodings of single words are remembered, as most words recur.

    A space before a word always starts a new unit of the vocabulary's split,
    so a text's ids are those of its space-separated words, one after another.
    Texts with other runs of white space are encoded whole.
    """

    def __init__(self, tokenizer_dir: str):
        super().__init__()
        with open(os.path.join(tokenizer_dir, VOCABULARY_FILE), encoding="utf-8") as file:
            special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        with open(os.path.join(tokenizer_dir, RANK_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        closing = [rank for token, rank in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]
        self.ends_sentence = np.isin(np.arange(max([*ranks.values(), *special.values()]) + 1), closing)

    def _ids(self, text: str) -> bytes:
        return np.array(self.ranks.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(f" {word}")
        if len(word) < 40:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not all(rest) or any(map(str.isspace, "".join([w[0] for w in rest]))):
            return self._ids(text)
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


def best_cuts(places: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Indices of the places to cut at, the last always among them.

    ``places`` are ascending stream positions, each within ``size`` of the one
    before (the first within ``size`` of 0). The cost of a stretch is its
    padding to ``size`` plus the penalty of the cut that ends it; the cheapest
    start of a stretch is the minimum over a sliding window, kept in a queue.
    """
    at, penalty = [0, *places.tolist()], [0, *penalties.tolist()]
    cost, previous, queue = [0] * len(at), [0] * len(at), deque([(0, 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - size:
            queue.popleft()
        least, previous[j] = queue[0]
        cost[j] = least + size - at[j] + penalty[j]
        key = cost[j] + at[j]
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j - 1)
        j = previous[j]
    return cuts[::-1]


def cut_places(ids: np.ndarray, document_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, and their penalties."""
    penalty = np.full(len(ids) + 1, np.iinfo(np.int64).max)
    penalty[np.flatnonzero(ends_sentence[ids]) + 1] = SENTENCE_PENALTY
    penalty[document_ends] = 0
    places = np.flatnonzero(penalty[1:] != np.iinfo(np.int64).max) + 1
    before = np.concatenate([[0], places])
    for k in np.flatnonzero(np.diff(np.append(before, len(ids))) > LONGEST_STRETCH):
        stop = before[k + 1] if k + 1 < len(before) else len(ids)
        penalty[np.arange(before[k] + LONGEST_STRETCH, stop, LONGEST_STRETCH)] = INNER_PENALTY
    places = np.flatnonzero(penalty[1:] != np.iinfo(np.int64).max) + 1
    return places, penalty[places]


def pack_stream(documents: Iterator[tuple[object, bytes]], ends_sentence: np.ndarray, size: int) -> Iterator[tuple]:
    """Pieces (key, start, length, ids, document tokens, sequence, offset) of a stream of encoded documents.

    About ``BLOCK_TOKENS`` tokens are packed at a time. The last sequence of a
    block stays open and starts the next block.
    """
    held, waiting, sequence = [], 0, 0  # held: [key, ids, tokens already placed]

    def place(last: bool) -> Iterator[tuple]:
        nonlocal held, waiting, sequence
        stream = np.concatenate([ids[done:] for _, ids, done in held])
        ends = np.cumsum([len(ids) - done for _, ids, done in held])
        places, penalties = cut_places(stream, ends, ends_sentence)
        cuts = places[best_cuts(places, penalties, size)].tolist()
        begin, k = 0, 0
        for cut in cuts if last else cuts[:-1]:
            offset = 0
            while begin < cut:
                key, ids, done = held[k]
                length = min(len(ids) - done, cut - begin)
                yield key, done, length, ids[done:done + length].tobytes(), len(ids), sequence, offset
                begin, offset, held[k][2] = begin + length, offset + length, done + length
                k += held[k][2] == len(ids)
            sequence += 1
        held, waiting = held[k:], waiting - begin

    for key, encoded in documents:
        ids = np.append(np.frombuffer(encoded, dtype="<u4"), np.array([END_OF_DOCUMENT], dtype="<u4")).astype("<u4")
        held.append([key, ids, 0])
        waiting += len(ids)
        if waiting >= BLOCK_TOKENS:
            yield from place(last=False)
    if held:
        yield from place(last=True)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's tokens and an end token, dealt in order into sequences of at most ``size`` tokens.

    One row per piece: its document, the document's tokens before it, its ids
    (little-endian unsigned 32-bit), the document's total, the sequence and the
    place in it. NULL text is an empty document: the end token alone. Documents
    keep their order within an input partition and only the last sequence of a
    partition may be short for want of documents. Other columns are ignored.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        first = TaskContext.get().partitionId() << 32
        key_type = pa.int64()

        def documents() -> Iterator[tuple[object, bytes]]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.column(0).type
                for key, text in zip(batch.column(0), batch.column(1), strict=True):
                    yield key.as_py(), encoder.encode(text.as_py() or "")

        rows, tokens = [], 0
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [key_type, *types], strict=True)],
                                              names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for *piece, sequence, offset in pack_stream(documents(), encoder.ends_sentence, size):
            rows.append((*piece, first + sequence, offset))
            tokens += piece[2]
            if tokens >= BLOCK_TOKENS:
                yield batch_of(rows)
                rows, tokens = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(
        pack_partition, PIECES.format(key=docs.schema["doc_id"].dataType.simpleString()))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
