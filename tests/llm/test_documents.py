"""Near duplicates, repeated lines, benchmark passages, shards, quality rules and tool calls on small tables, odd rows included.

All texts are made up for these tests.
"""

from __future__ import annotations

import random
from collections import Counter

from casebook.llm import decontamination, near_duplicates, quality_rules, repeated_lines, sharding, tool_calls

DOCS = "doc_id bigint, text string, node string"
WORDS = [a + b for a in "bcdfghjklm" for b in ("ane", "ilt", "orm", "usk", "eap")]


def prose(seed: int, sentences: int) -> str:
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(WORDS, k=9)).capitalize() + "." for _ in range(sentences))


def test_near_duplicates(spark):
    base = prose(1, 20).split()
    edited = [*base[:100], "changed", *base[101:]]
    rows = [(5, " ".join(base), "x"), (3, " ".join(edited), "x"), (9, " ".join(base).upper(), None), (4, prose(2, 20), "x"),
            (6, None, "x"), (7, " ", "x"), (8, "two words", "x"), (10, "Two  words", "x"), (None, "two words", "x")]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.component_id, r.kept) for r in got} == {
        3: (3, True), 5: (3, False), 9: (3, False), 4: (4, True), 6: (6, True), 7: (7, True), 8: (8, True), 10: (8, False), None: (None, True)}
    assert near_duplicates.group_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_near_duplicates_at_another_similarity(spark):
    base = [f"w{i}" for i in range(104)]
    edited = [*base[:30], "changed", *base[31:70], "changed", *base[71:]]  # 90 of 110 shingles are common
    docs = spark.createDataFrame([(1, " ".join(base), "x"), (2, " ".join(edited), "x")], DOCS)
    assert near_duplicates.group_near_duplicates(docs).where("kept").count() == 2
    assert near_duplicates.group_near_duplicates(docs, percent=80).where("kept").count() == 1
    assert (near_duplicates.chunks_for(85), near_duplicates.distance_for(85)) == (6, 38)


def test_many_edited_copies_are_grouped_without_comparing_all_pairs(spark, monkeypatch):
    rng, base = random.Random(70), prose(71, 16).split()
    texts = []
    for _ in range(250):
        words = base.copy()
        for at in rng.sample(range(len(base)), rng.randint(1, 5)):
            words[at] = rng.choice(WORDS)
        texts.append(words)
    sets = [{tuple(w.lower() for w in words[i:i + 5]) for i in range(len(words) - 4)} for words in texts]
    want = list(range(len(texts)))
    for b, second in enumerate(sets):
        for a, first in enumerate(sets[:b]):
            if want[a] != want[b] and 100 * len(first & second) >= 85 * len(first | second):
                low, high = sorted([want[a], want[b]])
                want = [low if c == high else c for c in want]
    compared, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, *more: compared.append(pairs.distinct().count()) or confirmed(pairs, *more))
    docs = spark.createDataFrame([(i, " ".join(words), "x") for i, words in enumerate(texts)], DOCS)
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got == dict(enumerate(want)) and len(set(want)) > 50
    assert sum(compared) < 4 * len(texts)


def test_repeated_lines(spark):
    passage = prose(3, 7)
    rows = [(1, f"{prose(4, 3)} {passage}", "x"), (2, f"{prose(5, 3)} {passage} {prose(6, 2)}", "x"), (3, None, "x"), (4, "", "x"),
            (5, passage, "x"), (6, prose(7, 2), "x"), (7, prose(7, 1), "x"), (None, passage, "x")]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    before = {r[0]: r[1] for r in rows}
    assert {k for k in got if got[k] != before[k]} == {2, 5}
    assert got[2] == f"{prose(5, 3)} {prose(6, 2)}"
    assert got[5].strip() == ""
    assert repeated_lines.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_passage_of_lines_first_seen_apart(spark):
    lines = [" ".join(prose(20 + i, 2).split()[:15]) + "." for i in range(4)]
    rows = [*((i, f"{prose(30 + i, 2)} {line}", "x") for i, line in enumerate(lines)), (4, " ".join(lines), "x"), (5, f"{' '.join(lines)} {prose(40, 1)}", "x")]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {r[0]: r[1] for r in rows[:5]} | {5: prose(40, 1)}


def test_repeated_passage_inside_sentences(spark):
    words = random.Random(50).choices(WORDS, k=51)
    rows = [(1, f"One {' '.join(words)} ends here.", "x"), (2, f"Another\n{'  '.join(words)} goes on.", "x"), (3, " ".join(["same"] * 80), "x"),
            (4, " ".join(["same"] * 70), "x"), (5, f"Short {' '.join(words[:29])} stays.", "x")]
    got = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Another\ngoes on.", 51), 3: ("same ", 79), 4: ("", 70), 5: (rows[4][1], 0)}


def test_repeated_passages_equal_a_word_by_word_search(spark):
    rng, n = random.Random(60), 12
    pool = [rng.choices(WORDS, k=rng.randint(5, 70)) for _ in range(12)]
    texts = [[word for _ in range(rng.randint(0, 9)) for word in rng.choice([*pool, ["same"] * 9, rng.choices(WORDS, k=20)])] for _ in range(80)]
    texts += [texts[3], texts[5] * 3, pool[0] * 400]
    seen, want = set(), {}
    for doc_id, words in enumerate(texts):
        cut = set()
        for at in range(len(words) - n + 1):
            window = tuple(words[at:at + n])
            if window in seen:
                cut.update(range(at, at + n))
            seen.add(window)
        want[doc_id] = ([word for at, word in enumerate(words) if at not in cut], len(cut))
    docs = spark.createDataFrame([(i, "\n " * (i % 2) + " ".join(words), "x") for i, words in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: (r.text.split(), r.n_removed) for r in repeated_lines.drop_repeated_lines(docs, n).collect()}
    assert got == want


def test_repeated_passages_are_found_by_spark_expressions_alone(spark, monkeypatch):
    queries, stored = [], repeated_lines._stored
    monkeypatch.setattr(repeated_lines, "_stored", lambda df, name: queries.append(df) or stored(df, name))
    docs = spark.createDataFrame([(i, prose(80, 5), "x") for i in range(3)], DOCS)
    queries.append(repeated_lines.drop_repeated_lines(docs))
    assert [r.n_removed for r in queries[-1].orderBy("doc_id").collect()] == [0, 45, 45]
    for query in queries:
        plan = query._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def test_benchmark_passages(spark):
    item = prose(8, 5)
    changed = item.split()
    changed[43] = "changed"  # in two of the 41 shingles
    rows = [(1, f"{prose(9, 4)} so {item.upper()} {prose(10, 4)}", "x"), (2, prose(11, 9), "x"), (3, None, "x"), (4, "", "x"),
            (5, " ".join([*prose(12, 2).split(), *changed]), "x"), (6, item[:100], "x")]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in decontamination.find_passages(docs, items).collect()}
    assert set(got) == {1, 5}
    assert (got[1].item_id, got[1].start_word, got[1].n_words, got[1].similarity) == (7, 37, 45, 1.0)
    assert decontamination.find_passages(docs, items.limit(0)).count() == 0
    assert decontamination.find_passages(docs.limit(0), items).count() == 0


def test_repeated_shingles_of_an_item_must_recur_as_often(spark):
    items = spark.createDataFrame([(1, "ha " * 44 + "end")], "item_id int, text string")
    rows = [(1, "ha " * 36 + "and then nine other words come after that laughter", "x"), (2, f"so {'ha ' * 44}end", "x")]
    got = decontamination.find_passages(spark.createDataFrame(rows, DOCS), items).collect()
    assert [(r.doc_id, r.similarity) for r in got] == [(2, 1.0)]


def test_shards_are_even_and_slots_gapless(spark):
    docs = spark.range(10_003).selectExpr("if(id < 3000, null, id) as doc_id", "id as other", "'x' as shard")
    got = sharding.assign_shards(docs, ["doc_id", "other"], 8).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == 10_003 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert sharding.assign_shards(docs.limit(0), ["doc_id"], 8).count() == 0


def test_quality_rules(spark):
    again = "one two three four five six seven eight nine ten"
    rows = [(1, prose(13, 9), "x"), (2, None, "x"), (3, "", "x"), (4, f"{again}\n{again}\n{prose(14, 9)}", "x"), (5, "a # b", "x")]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[4].n_dup_lines, got[4].n_repeat_words, got[4].n_words) == (1, 20, 101)
    assert (got[5].word_chars, got[5].n_symbols, got[5].base_failed) == (3, 1, True)
    assert got[2].n_words == got[3].n_words == 0 and not got[2].kept
    assert quality_rules.judge(spark.createDataFrame([], DOCS)).count() == 0


def test_tool_calls(spark):
    calls = [("c", "1", None, "search", '{"q": "x", "n": 2}'), ("c", "2", "1", "search", '{"n": 1}'), ("c", "3", "2", "other", "{}"),
             ("c", "4", "5", "search", '{"q": "x"}'), ("c", "5", "4", "search", '{"q": "x"}'), ("c", "6", "3", "search", '{"q": "x"}'),
             ("c", "7", None, "search", "not json"), ("c", None, None, None, None)]
    calls = spark.createDataFrame(calls, "conv_id string, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([("c", "1", 'say "hi"'), ("c", "9", "stray")], "conv_id string, call_id string, content string")
    tools = spark.createDataFrame([("search", [("q", "STRING", True), ("n", "BIGINT", False)])],
                                  "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    got = {r.call_id: r for r in tool_calls.format_tool_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.problem) for k, r in got.items()} == {
        "1": (0, None), "2": (1, "invalid arguments"), "3": (2, "unknown tool"), "4": (None, "circular"), "5": (None, "circular"),
        "6": (3, "no result"), "7": (0, "invalid arguments")}
    assert got["1"].json == '{"arguments":{"n":2,"q":"x"},"id":"1","result":"say \\"hi\\"","tool":"search"}'


def test_messages_without_a_call(spark):
    calls = spark.createDataFrame([("c", "2", "1", "search", "{}")], "conv_id string, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([("c", "2", "found")], "conv_id string, call_id string, content string")
    tools = spark.createDataFrame([("search", [])], "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    messages = spark.createDataFrame([("c", "1", None, "system", "Be brief."), ("d", "1", None, None, None)],
                                     "conv_id string, call_id string, after string, role string, content string")
    got = tool_calls.format_tool_calls(calls, results, tools, messages).orderBy("conv_id", "level").collect()
    assert [tuple(r) for r in got] == [
        ("c", "1", 0, None, '{"content":"Be brief.","id":"1","role":"system"}'),
        ("c", "2", 1, None, '{"arguments":{},"id":"2","result":"found","tool":"search"}'),
        ("d", "1", 0, None, '{"content":null,"id":"1","role":null}')]


def test_calls_that_build_on_several(spark):
    links = {"a": "", "b": "a", "c": "b", "d": "ac", "e": "d", "f": "eb", "g": "h", "h": "g", "i": "ga", "j": "i", "k": "kf", "l": "xa"}
    steps = [("c", call, after) for call, earlier in links.items() for after in earlier or [None]]
    got = tool_calls.call_levels(spark.createDataFrame(steps, "conv_id string, call_id string, after string")).collect()
    assert {r.call_id: r.level for r in got} == {
        "a": 0, "b": 1, "c": 2, "d": 3, "e": 4, "f": 5, "g": None, "h": None, "i": None, "j": None, "k": None, "l": 1}
    assert len(got) == len(links)


def test_repeated_identifiers_keep_what_differs(spark):
    calls = spark.createDataFrame([("c", "1", None, "search", "{}")] * 2 + [("c", "2", None, "search", "{}")],
                                  "conv_id string, call_id string, after string, tool string, arguments string")
    results = spark.createDataFrame([("c", "1", "x"), ("c", "1", "y"), ("c", "1", "y"), ("c", "2", "z"), ("c", "2", "z")],
                                    "conv_id string, call_id string, content string")
    tools = spark.createDataFrame([("search", [])], "tool string, parameters array<struct<name: string, type: string, required: boolean>>")
    got = tool_calls.format_tool_calls(calls, results, tools).collect()
    assert sorted((r.call_id, r.problem or "", r.json.split('"result":"')[1][0]) for r in got) == [
        ("1", "repeated identifier", "x"), ("1", "repeated identifier", "y"), ("2", "", "z")]
