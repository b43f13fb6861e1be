"""Benchmark decontamination by winnowing, in DataFrame operations only.

A text's fingerprints are the minimum k-gram hashes of each sliding window of
k-grams. Two texts that share ``span`` words in a row always share a fingerprint
at the same place of that span, so an equi-join of fingerprints finds every such
passage; each hit then fixes an alignment of document and item, along which the
words are compared and every shared run of ``span`` words is marked.

Items of fewer than ``span`` words are matched whole. Null or wordless texts have
no words and never match; repeated rows each get their result; items with equal
text all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.llm.url_rules import LOWER, UPPER
from keeltrail.session import read_table

SPAN = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
POS_BITS = 28  # a word array of 2^28 entries exceeds what one row can hold
BROADCAST_ROWS = 500_000  # 12 bytes each


def _words(text):
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _fingerprints(table: DataFrame, keep: list[str], gram: int, window: int) -> DataFrame:
    """Rows (keep..., mark, pos) of the winnowed ``gram``-grams of column ``words``.

    Binding each array to a lambda variable makes Spark compute it once per row."""
    words = ", ".join(f"v[i + {j}]" for j in range(gram))
    packed = f"(xxhash64({words}) & {-1 << POS_BITS}L) | i"
    least = f"least({', '.join(f'g[i + {j}]' for j in range(window))})" if window > 1 else "g[i]"
    grams = f"transform(sequence(0, size(v) - {gram}), i -> {packed})"
    lows = f"array_distinct(transform(sequence(0, size(g) - {window}), i -> {least}))"
    marks = f"if(size(v) >= {gram + window - 1}, transform(array({grams}), g -> {lows})[0], cast(array() as array<bigint>))"
    rows = table.select(*keep, F.explode(F.expr(f"transform(array(words), v -> {marks})[0]")).alias("g"))
    return rows.select(*keep, F.shiftright("g", POS_BITS).alias("mark"), F.col("g").bitwiseAND((1 << POS_BITS) - 1).cast("int").alias("pos"))


def benchmark_overlap(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``n_hit`` (words inside a shared
    passage) and ``items`` (sorted ids, as text, of the items with one)."""
    key = F.md5(F.concat_ws("\u0001", F.col("doc_id").cast("string"), "text"))
    texts = docs.select("doc_id", key.alias("key"), _words(F.col("text")).alias("words"))
    tests = items.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words")).where("size(words) > 0")
    short = [r[0] for r in tests.where(F.size("words") < span).select(F.size("words")).distinct().collect()]
    gram = min(GRAM, span)
    aligned = None
    for length, n, window in [(None, gram, span - gram + 1), *((n, n, 1) for n in sorted(short))]:
        own = tests.where(F.size("words") >= span if length is None else F.size("words") == length)
        marks = _fingerprints(own, ["item"], n, window).withColumnRenamed("pos", "at")
        if marks.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
            marks = F.broadcast(marks)
        found = _fingerprints(texts, ["key"], n, window).join(marks, "mark").select("key", "item", (F.col("pos") - F.col("at")).alias("shift"))
        aligned = found if aligned is None else aligned.unionByName(found)
    aligned = aligned.distinct()
    pairs = aligned.join(tests.withColumnRenamed("words", "test"), "item").join(texts.drop("doc_id"), "key")
    same = "transform(array(words), v -> array_join(transform(test, (w, i) -> if(coalesce(get(v, i + shift) = w, false), '1', '0')), ''))[0]"
    pairs = pairs.select("key", "item", "shift", F.expr(same).alias("same"), F.least(F.lit(span), F.size("test")).alias("n"))
    starts = "transform(array(same), s -> filter(sequence(1, length(s) - n + 1), i -> substring(s, i, n) = repeat('1', n)))[0]"
    runs = pairs.select("key", "item", "shift", "n", F.expr(starts).alias("starts")).where("size(starts) > 0")
    hit = runs.select("key", "item", F.explode(F.expr("array_distinct(flatten(transform(starts, i -> sequence(i + shift - 1, i + shift + n - 2))))")).alias("pos"))
    words = hit.select("key", "pos").distinct().groupBy("key").agg(F.count("*").alias("n_hit"))
    named = hit.select("key", "item").distinct().groupBy("key").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return (
        texts.select("doc_id", "key", F.size("words").cast("long").alias("n_words"))
        .join(words.join(named, "key"), "key", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, span: int = SPAN) -> DataFrame:
    """The documents that share no passage with an item, all columns kept."""
    bad = benchmark_overlap(docs, items, span).where("n_hit > 0").select(F.col("doc_id").alias("_bad")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("_bad")), "left_anti")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words that lie in a benchmark passage, and the items they come from."""
    found = benchmark_overlap(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
