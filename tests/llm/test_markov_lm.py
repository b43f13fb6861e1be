"""Counts and base scores of the hidden Markov language model against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from keeltrail.llm import markov_lm


def test_counts_and_base_scores_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(markov_lm, "CHUNK_CHARS", 40)
    texts = ["The cat sat", "the dog sat down", None, "", " a  cat\ta\x0bdog\n\n", "the cat sat", "Éa cat " * 40]  # made up for the test
    rows = [(i, t, i % 3 != 1) for i, t in enumerate(texts)] + [(0, texts[0], True), (None, "no id", True)]
    got = markov_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)).collect()
    lower = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    seen = Counter(w for _, t, train in rows if train for w in lower(t))
    total = sum(seen.values())
    want = sorted((-1 if i is None else i, len(lower(t)), sum(w in seen for w in lower(t)), total) for i, t, _ in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in got) == want
    base = {i: sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in lower(t)) for i, t, _ in rows}
    assert all(r.base_score == pytest.approx(base[r.doc_id]) and r.score < 0 for r in got)


def test_empty_table_gives_no_scores(spark):
    assert markov_lm.score_texts(spark.createDataFrame([], "doc_id long, text string, train boolean")).count() == 0
