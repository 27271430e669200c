"""Licence scan: which licence statements a text quotes, where, and how completely.

Licence templates are read into one suffix automaton over word tokens. A text
streams through it once and yields, at every word, the longest run of words up
to there that occurs in any template (its matching statistics). Long runs of
the same template are chained into covered spans; short fixed phrases are found
at every place where their words stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.tables import read_table

#: Words are runs of ASCII digits and letters and of everything outside ASCII, with A-Z in lower case.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases reported at every place they stand, with the licence they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Public licence statements, with the licence they belong to.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]
#: Shortest run of words that counts as a quotation, words two chained runs may lie apart, least covered share of a template.
LEAST_RUN = 4
LARGEST_GAP = 5
LEAST_COVER = 0.8


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


@dataclass
class State:
    """Word sequences that end at the same places of the templates; ``length`` is that of the longest."""

    length: int
    link: int = -1
    next: dict = field(default_factory=dict)
    templates: int = 0  # bit t: the sequences occur in template t
    phrases: tuple = ()  # (words, label) of the phrases that end the longest sequence


class Automaton:
    """Suffix automaton of several token sequences, kept apart by separators that no text contains."""

    def __init__(self, templates: Iterable[list[bytes]], phrases: dict[str, str]):
        self.states, last = [State(0)], 0
        split = [(words(p), label) for p, label in phrases.items()]
        for t, tokens in enumerate([*templates, *(p for p, _ in split)]):
            for token in [*tokens, t]:
                last = self._extend(last, token)
                self.states[last].templates |= 1 << t
        shortest_first = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(shortest_first):
            self.states[self.states[s].link].templates |= self.states[s].templates
        for phrase, label in split:
            at = 0
            for token in phrase:
                at = self.states[at].next[token]
            self.states[at].phrases += ((len(phrase), label),)
        for s in shortest_first:
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _extend(self, last: int, token: object) -> int:
        states = self.states
        new = len(states)
        states.append(State(states[last].length + 1, 0))
        while last >= 0 and token not in states[last].next:
            states[last].next[token] = new
            last = states[last].link
        if last >= 0:
            target = states[last].next[token]
            if states[target].length > states[last].length + 1:
                copy = len(states)
                states.append(State(states[last].length + 1, states[target].link, dict(states[target].next)))
                states[target].link = copy
                while last >= 0 and states[last].next.get(token) == target:
                    states[last].next[token] = copy
                    last = states[last].link
                target = copy
            states[new].link = target
        return new

    def scan(self, tokens: list[bytes]) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, int]]]:
        """Phrase places (start, end, label) and runs (start, end, templates) that cannot be extended to the right."""
        places, runs, states = [], [], self.states
        here, length, start = states[0], 0, states[0].next
        for i, token in enumerate(tokens):
            if not length and token not in start:
                continue
            if token not in here.next:
                if length >= LEAST_RUN:
                    runs.append((i - length, i, here.templates))
                while here.link >= 0 and token not in here.next:
                    here = states[here.link]
                    length = here.length
            following = here.next.get(token)
            if following is None:
                continue
            here, length = states[following], length + 1
            places += [(i + 1 - n, i + 1, label) for n, label in here.phrases if n <= length]
        if length >= LEAST_RUN:
            runs.append((len(tokens) - length, len(tokens), here.templates))
        return places, runs


def chain(runs: list[tuple[int, int, int]], sizes: list[int]) -> list[tuple[int, int, int, float]]:
    """Spans (template, start, end, covered share) made of runs of one template that follow each other closely."""
    spans = []
    for t, size in enumerate(sizes):
        start = end = covered = 0
        for a, b, templates in [*runs, (1 << 60, 1 << 60, 1 << t)]:
            if not templates >> t & 1:
                continue
            if covered and a > end + LARGEST_GAP:
                spans.append((t, start, end, min(1.0, covered / size)))
                covered = 0
            if not covered:
                start, end = a, a
            covered += max(0, b - max(a, end))
            end = max(end, b)
    return [s for s in spans if s[3] >= LEAST_COVER]


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id with ``found``: the number of words, every phrase place and every covered template span of the whole text.

    NULL and empty texts have no words and no finds. Places and spans count
    words from 0, the end excluded; a span's share is the part of its template
    that the text quotes.
    """

    @F.arrow_udf("struct<n_words: bigint, places: array<struct<start: bigint, end: bigint, label: string>>, "
                 "spans: array<struct<start: bigint, end: bigint, label: string, share: double>>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [words(text) for _, text in templates]
        automaton, sizes = Automaton(tokens, phrases), [len(t) for t in tokens]
        place = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])
        span = pa.struct([*place, ("share", pa.float64())])
        for texts in batches:
            rows = []
            for text in texts:
                tokens = words(text.as_py())
                places, runs = automaton.scan(tokens)
                rows.append({
                    "n_words": len(tokens), "places": [dict(zip(("start", "end", "label"), p, strict=True)) for p in places],
                    "spans": [{"start": a, "end": b, "label": templates[t][0], "share": share} for t, a, b, share in chain(runs, sizes)],
                })
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("places", pa.list_(place)), ("spans", pa.list_(span))]))

    return docs.select("doc_id", find("text").alias("found"))


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of every document, with the number and the first and last place of the fixed phrases."""
    found = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "found.*")
    starts, named = F.col("places.start"), F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), _listed(named).alias("base_labels"),
        _listed(F.concat(named, F.col("spans.label"))).alias("labels"),
        F.greatest(F.coalesce(F.array_max("spans.share"), F.lit(0.0)),
                   F.when(F.size("places") > 0, F.lit(0.5)).otherwise(F.lit(0.0))).alias("score"), "spans")
