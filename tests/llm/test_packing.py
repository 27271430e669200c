"""Packing: exact round trips, agreement with the tokenizer, and cuts no worse than an exhaustive search."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from casebook.llm import packing

#: Made-up texts with white space, scripts and special strings that could upset the split into words.
ODD = ["", " ", "a  b", "x \n y", "tab\t here ", "end\n", "\n\n start", "don't  stop", "été 12 34", "<|endoftext|> plain", "a <|endoftext|><|endoftext|>b  <|endoftext|>\n",
       "a b  c", "\x1c a", "word\n\n next", "日本語 テキスト", "🙂 ok", "a " * 3000, "z" * 5000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def check_pieces(rows, texts, tokenizer, size=packing.SEQUENCE_TOKENS):
    """Every document's pieces give its ids back, and every sequence is filled without gaps."""
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(texts)
    for key, pieces in by_doc.items():
        ids = [*tokenizer.encode(texts[key] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        at = 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            own = np.array(ids[at:at + p.length], dtype="<u4").tobytes()
            assert (bytes(p.ids) == own) if hasattr(p, "ids") else (p.ids_crc32 == zlib.crc32(own))
            at += p.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert 0 < at <= size
    return sum(r.length for r in rows) / (size * len(by_sequence))


def test_documents_round_trip(spark, small_dir, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert check_pieces(packing.packed_documents(spark, small_dir).collect(), texts, tokenizer) > 0.98


def test_odd_texts_round_trip(spark, tokenizer):
    texts = dict(enumerate([*ODD, None]))
    docs = spark.createDataFrame([(k, t, k) for k, t in texts.items()], "doc_id int, text string, start int").coalesce(1)
    check_pieces(packing.pack(docs).collect(), texts, tokenizer)
    check_pieces(packing.pack(docs, size=300).collect(), texts, tokenizer, 300)
    assert packing.pack(docs.limit(0)).count() == 0


def test_blocks_join_without_loss(spark, tokenizer, monkeypatch):
    rng = random.Random(1)
    ends = np.zeros(100, dtype=bool)
    ends[7] = True
    documents = [(k, np.array([rng.randrange(2, 100) for _ in range(rng.randint(0, 90))], dtype="<u4").tobytes()) for k in range(200)]
    monkeypatch.setattr(packing, "BLOCK_TOKENS", 500)
    pieces = list(packing.pack_stream(iter(documents), ends, 64))
    whole = b"".join(p[3] for p in pieces)
    assert whole == b"".join(ids + np.array([1], dtype="<u4").tobytes() for _, ids in documents)
    assert [p[5] for p in pieces] == sorted(p[5] for p in pieces)


def test_cuts_cost_no_more_than_any_other_choice():
    rng = random.Random(2)
    for _ in range(100):
        places = np.cumsum([rng.randint(1, 9) for _ in range(9)])
        penalties = np.array([rng.choice([0, 4, 64]) for _ in places])

        def cost(cuts, places=places, penalties=penalties):
            bounds = [0, *(places[c] for c in cuts)]
            if max(np.diff(bounds)) > 12:
                return float("inf")
            return sum(12 - np.diff(bounds)) + sum(penalties[c] for c in cuts)

        every = [(*c, 8) for n in range(9) for c in combinations(range(8), n)]
        assert cost(packing.best_cuts(places, penalties, 12)) == min(map(cost, every))
