"""The licence scan against a plain search for the phrases, and its template spans on small texts."""

from __future__ import annotations

import random
import re

from casebook.llm import licences

SCHEMA = "doc_id bigint, text string, source string"


def phrase_places(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Every place of every phrase, found word by word."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in licences.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_match_a_plain_search(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = licences.document_licences(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, found = phrase_places(texts[r.doc_id])
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base) == (n, len(found))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1


def test_phrases_inside_shuffled_licence_words(spark):
    """Made-up texts of licence words only, so that matches overlap and break off everywhere."""
    rng = random.Random(3)
    pool = sorted({w.decode() for _, t in licences.TEMPLATES for w in licences.words(t)}) + ["mit license"] * 9 + ["general public"] * 9
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 60))) for _ in range(300)] + ["MIT License", "general public general public license"]
    got = licences.scan_licences(spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)).collect()
    for r in got:
        assert (r.found.n_words, sorted((p.start, p.label) for p in r.found.places)) == phrase_places(texts[r.doc_id])


def test_runs_are_the_longest_that_occur_in_a_template():
    templates = [licences.words(t) for _, t in licences.TEMPLATES]
    automaton = licences.Automaton(templates, licences.PHRASES)
    rng = random.Random(5)
    pool = [w for t in templates for w in t]
    occurs = lambda part: any(part == t[i:i + len(part)] for t in templates for i in range(len(t)))
    for _ in range(200):
        a, b = (rng.randrange(len(pool) - 12) for _ in range(2))
        tokens = pool[a:a + rng.randint(3, 12)] + pool[b:b + rng.randint(3, 12)]
        _, runs = automaton.scan(tokens)
        for start, end, _ in runs:
            assert occurs(tokens[start:end])
            assert end == len(tokens) or not occurs(tokens[start:end + 1])
            assert start == 0 or not occurs(tokens[start - 1:end])


def test_template_spans_and_odd_texts(spark):
    notice = licences.TEMPLATES[6][1]
    rows = [(1, f"Some words. {notice}. More.", None), (2, None, None), (3, "", "a"), (4, "licensed under cc by nc 4 0", "a"),
            (5, notice.replace("source and", "source or"), "a"), (5, " ".join(notice.split()[:5]), "a")]
    got = licences.scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()
    spans = sorted((r.doc_id, [(s.label, s.start, s.end, round(s.share, 2)) for s in r.found.spans]) for r in got)
    size = len(licences.words(notice))
    assert spans == [(1, [("bsd", 2, 2 + size, 1.0)]), (2, []), (3, []), (4, [("cc-by-nc", 0, 7, 1.0)]),
                     (5, []), (5, [("bsd", 0, size, round((size - 1) / size, 2))])]
    assert licences.scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
