"""Quality rules as a short-circuit cascade, in DataFrame operations only.

Every rule is a condition on ``text`` that rejects a document. What a rule costs and
which documents it rejects are measured on a sample; the rules then run in the order of
rejections per cost among the documents that the rules before them leave. A document
leaves at its first failing rule, so costly rules see few of the bad ones. The order
changes the time taken and which failing rule is named, never which documents stay.

Words are runs of anything but ASCII white space. A null or empty text has no words and
fails ``few_words``; repeated rows are judged alike; texts of any length are judged whole.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.session import read_table, shared_dir

SAMPLE_DOCS = 500  # expected size of the sample that costs are measured on
WINDOW = 8

WORDS = r"coalesce(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]+', 0), cast(array() as array<string>))"

# Figures and rules are SQL over ``text`` and ``words``, the array of its words.
N_WORDS = "size(words)"
WORD_CHARS = "length(array_join(words, ''))"
N_SYMBOLS = "coalesce(length(text) - length(regexp_replace(text, '[#*$%&|<>]+', '')), 0)"
# Lines with a word, less the different ones among them.
N_DUP_LINES = r"""coalesce(transform(array(filter(split(text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')),
    x -> size(x) - size(array_distinct(x)))[0], 0)"""


def with_words(sql: str) -> str:
    """``sql`` with ``words`` bound to a lambda variable: found once, whatever columns there are."""
    return f"transform(array({WORDS}), words -> {sql})[0]"


def _repeated_words() -> str:
    """SQL for the number of words inside a ``WINDOW``-word window found twice or more.

    Window hashes are sorted with their places, so that repeats are neighbours; texts
    without a repeated hash skip that. As with the words, a lambda variable holds each
    array that is used more than once."""
    window = ", ".join(f"h[i + {j}]" for j in range(WINDOW))
    hashes = f"transform(sequence(0, size(h) - {WINDOW}), i -> xxhash64({window}))"
    twice = "filter(sequence(0, size(s) - 1), j -> coalesce(get(s, j - 1).g = s[j].g, false) or coalesce(get(s, j + 1).g = s[j].g, false))"
    places = f"transform(array(sort_array(transform(g, (x, i) -> struct(x as g, i as i)))), s -> sort_array(transform({twice}, j -> s[j].i)))[0]"
    covered = f"aggregate(sequence(0, size(p) - 1), 0, (n, k) -> n + least({WINDOW}, coalesce(get(p, k + 1) - p[k], {WINDOW})))"
    count = f"transform(array({places}), p -> {covered})[0]"
    known = f"transform(array({hashes}), g -> if(size(array_distinct(g)) = size(g), 0, {count}))[0]"
    return f"if(size(words) < {WINDOW}, 0, transform(array(transform(words, w -> xxhash64(w))), h -> {known})[0])"


N_REPEAT_WORDS = _repeated_words()

RULES = {
    "few_words": "size(words) < 20",
    "repeated_words": f"100 * {N_REPEAT_WORDS} > 30 * size(words)",
    "symbols": f"10 * {N_SYMBOLS} > size(words)",
    "exclamations": "3 * (length(text) - length(regexp_replace(text, '[!?]+', ''))) > size(words)",
    "capitals": f"3 * length(regexp_replace(text, '\\\\P{{Lu}}+', '')) > {WORD_CHARS}",
    "word_length": f"{WORD_CHARS} not between 2 * size(words) and 15 * size(words)",
    "few_letters": f"10 * length(regexp_replace(text, '[\\\\p{{L}} \\\\n]+', '')) > 4 * {WORD_CHARS}",
    "repeated_lines": rf"100 * {N_DUP_LINES} > 40 * size(split(text, '\n'))",
}


def cascade_order(docs: DataFrame, rules: dict[str, str] = RULES, sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """Names of ``rules`` by rejections per second among the sampled documents still left."""
    rows = docs.count()
    if not rows or len(rules) < 2:
        return list(rules)
    shared_dir(docs.sparkSession)
    sample = docs.select("text").sample(min(1.0, sample_docs / rows), seed=1).checkpoint()
    # One row for each combination of failing rules.
    flags = ", ".join(f"'{name}', coalesce({rule}, false)" for name, rule in rules.items())
    groups = sample.select(F.expr(with_words(f"named_struct({flags})")).alias("f")).groupBy("f").agg(F.count("*").alias("docs")).collect()

    def seconds(rule: str) -> float:
        took = []
        for _ in range(2):
            start = time.perf_counter()
            sample.agg(F.count_if(F.expr(with_words(rule)))).collect()
            took.append(time.perf_counter() - start)
        return min(took)

    idle = seconds("size(words) < 0")
    cost = {name: max(seconds(rule) - idle, 0.001) for name, rule in rules.items()}
    order, left = [], groups
    while len(order) < len(rules):
        gain = {name: sum(g["docs"] for g in left if g["f"][name]) / cost[name] for name in rules if name not in order}
        best = max(gain, key=lambda name: (gain[name], -cost[name]))
        order.append(best)
        left = [g for g in left if not g["f"][best]]
    return order


def judge_quality(docs: DataFrame, rules: dict[str, str] = RULES, order: list[str] | None = None, figures: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with ``failed_rule``, the first rule in cascade order that rejects the
    document, or null; and with ``figures`` (name to SQL). Input columns of these names
    are replaced."""
    tests = " ".join(f"when {rules[name]} then '{name}'" for name in order or cascade_order(docs, rules))
    columns = (figures or {}) | {"failed_rule": f"case {tests} end"}
    found = F.expr(with_words(f"named_struct({', '.join(f"'{name}', {sql}" for name, sql in columns.items())})"))
    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in columns]
    return docs.select(F.struct("*").alias("doc"), found.alias("found")).select(*kept, "found.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's length and repetition figures, and whether the rules keep it."""
    figures = {"n_words": N_WORDS, "word_chars": WORD_CHARS, "n_symbols": N_SYMBOLS, "n_dup_lines": N_DUP_LINES, "n_repeat_words": N_REPEAT_WORDS}
    figures = {name: f"cast({sql} as bigint)" for name, sql in figures.items()}
    # The two rules that these figures settle need no second look at the text.
    others = {name: rule for name, rule in RULES.items() if name not in ("few_words", "repeated_words")}
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"), others, figures=figures)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *figures, failed.alias("base_failed"), (~failed & F.col("failed_rule").isNull()).alias("kept"))
