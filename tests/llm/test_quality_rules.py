"""Quality figures against a plain count, and the cascade on rows made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from keeltrail.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_figures(text):
    words = WORD.findall(text or "")
    at = {}
    for i in range(len(words) - 7):
        at.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def made_up_texts():
    draw = random.Random(4)
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "a " * 40, "x\n\nx\n x\nx", "#*$ 𝔘nicode ñ b  c", "a b c d e f g h " * 2 + "z"]
    for _ in range(40):
        words = draw.choices("abcdefg#", k=draw.randint(5, 120))
        texts.append("".join(w + draw.choice(" \n\t") for w in words * draw.randint(1, 2)))
    return texts + ["ordinary words in a long enough line of prose that nothing is wrong with at all, as far as rules can tell today"] * 2


def test_figures_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    figures = [Q.N_WORDS, Q.WORD_CHARS, Q.N_SYMBOLS, Q.N_DUP_LINES, Q.N_REPEAT_WORDS]
    for r in docs.select("id", *[F.expr(Q.with_words(sql)).alias(f"f{i}") for i, sql in enumerate(figures)]).collect():
        assert tuple(r)[1:] == plain_figures(texts[r.id]), texts[r.id]


def test_order_never_changes_which_documents_stay(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)], "id long, text string, words string, failed_rule string")
    ordered = Q.judge_quality(docs)
    assert ordered.columns == ["id", "text", "words", "failed_rule"]
    passed = sorted(r.id for r in ordered.where("failed_rule is null").collect())
    back = Q.judge_quality(docs, order=list(reversed(Q.RULES)))
    assert passed == sorted(r.id for r in back.where("failed_rule is null").collect())
    assert passed[-2:] == [len(texts) - 2, len(texts) - 1]
    assert {r.failed_rule for r in Q.judge_quality(docs, order=list(Q.RULES)).where("id < 4").collect()} == {"few_words"}
    assert Q.judge_quality(docs.limit(0)).count() == 0


def test_a_rule_that_rejects_more_comes_first(spark):
    docs = spark.createDataFrame([(f"word {'x' * (i % 10)}",) for i in range(200)], "text string")
    rules = {"never": Q.RULES["repeated_words"], "often": "length(text) > 6"}
    assert Q.cascade_order(docs, rules) == ["often", "never"]
