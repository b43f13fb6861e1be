"""Periodic runs against a search of every period, on texts made up for the test."""

from __future__ import annotations

import random

from keeltrail.llm.periodic_runs import periodic_runs, runs_of_texts


def plain_runs(words):
    n, runs, kept = len(words), [], [True] * len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            smaller = any(all(words[x] == words[x + p] for x in range(start, start + length - p)) for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                runs.append((start, length, q))
            i += 1
    for start, length, q in runs:
        kept[start + q:start + length] = [False] * (length - q)
    return sorted(runs), " ".join(w for w, keep in zip(words, kept) if keep)


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(8)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words = []
            for _ in range(draw.randint(0, 6)):
                words += draw.choices("abc", k=draw.randint(1, 12)) * draw.randint(1, 6)
                words = words[:len(words) - draw.randint(0, 2)]
            texts.append(" ".join(words))
        assert runs_of_texts(texts) == [plain_runs(t.split()) for t in texts]


def test_period_whose_short_grams_all_repeat():
    loop = (["a"] * 9 + ["b"]) + (["a"] * 10 + ["b"])
    assert ((0, 105, 21)) in runs_of_texts([" ".join(loop * 5)])[0][0]


def test_odd_rows(spark):
    long = "x y " * 60_000
    texts = [None, "", " \n", "a a a a a a", "a a a a a a", "a a a a a", "ñ b " * 6, long]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    assert rows == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([(0, 6, 1)], "a"), 4: ([(0, 6, 1)], "a"), 5: ([], "a a a a a"),
                    6: ([(0, 6, 1)], "ñ b"), 7: ([(0, 120_000, 2)], "x y")}
    assert periodic_runs(docs.limit(0)).count() == 0
