"""Token counts equal those of the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from casebook.llm.token_counts import VOCABULARY_FILE, TokenCounter, count_tokens

# Made up for the test: odd spaces, marks that combine, the vocabulary's own special strings, and long runs.
ODD = ["", " ", "\n \t", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|>", "it's don't 's", "\x1cx\x1fy\x85z w", "é ́a ΟΔΟΣ",
       "½²① 日本語 🙂🙂", "a" * 5_001, "ha" * 3_000 + "h", "banana" * 500]


def library_counts(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return [len(found.ids) for found in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library():
    chance = random.Random(5)
    texts = ODD + ["".join(chance.choice("abehinorst éß'<|>0 \n") for _ in range(chance.randint(1, 400))) for _ in range(500)]
    counter = TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    assert counter.count(texts) == library_counts(texts)
    assert counter.count(texts[::-1]) == library_counts(texts)[::-1]  # all words known by now


def test_table_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, "été " * 3_000, "x"), (3, "été " * 3_000, "x"), (None, "word", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = [(r.doc_id, r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, limit=3_000).collect()]
    long = library_counts(["été " * 3_000])[0]
    assert got == [(1, 0, 0, False), (2, 0, 0, False), *[(3, 18_000, long, long > 3_000)] * 2, (None, 4, 1, False)]
    assert count_tokens(docs.limit(0)).count() == 0
