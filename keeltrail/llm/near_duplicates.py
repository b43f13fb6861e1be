"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Documents with equal shingle sets become one node. Nodes that agree in some band of
min-hashes form families; at similarity 0.75 a pair agrees in none of the 40 bands
with a chance of 3 in 10 billion, and unrelated documents rarely meet. Each family's
sets are then joined by a signature tree: nodes hold the OR of their members' bitmaps
and the range of their sizes, and a dual traversal drops node pairs whose largest
possible overlap is too small or whose members are linked already. Large families
are split into blocks that meet two at a time, so no task holds more than two blocks.

Null or wordless texts have no shingles and stay alone; documents of fewer than five
words are one shingle; repeated rows share their component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.llm.components import connected_components
from keeltrail.session import fresh_dir, read_table

SHINGLE, PERCENT = 5, 75
BANDS, ROWS = 40, 3
BLOCK = 2000
FANOUT, BITS = 16, 4096
SLICE = 500


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


def shingle_set(text: str | None, words: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    h = np.array([words[w] for w in (text or "").encode().lower().split()], np.uint64)
    if not len(h):
        return h
    size = min(SHINGLE, len(h))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        out = (out ^ h[i:len(h) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """One key per set and band, from min-hashes of the non-empty ``sets``."""
    draw = np.random.default_rng(20).integers(1, 2**63, (BANDS * ROWS, 2), np.uint64)
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((BANDS, len(sets)), np.uint64)
    for i, (a, b) in enumerate(draw):
        low = np.minimum.reduceat(((flat * (a | np.uint64(1)) + b) >> np.uint64(32)).astype(np.uint32), starts)
        keys[i // ROWS] = (keys[i // ROWS] ^ (low + np.uint64(i + 1))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return keys.T.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = _Hashes()
    for batch in batches:
        for i in range(0, len(batch), SLICE):
            part = batch.iloc[i:i + SLICE]
            if len(words) > 500_000:
                words.clear()
            sets = [shingle_set(t, words) for t in part["text"]]
            full = [s for s in sets if len(s)]
            keys = iter(_bands(full) if full else ())
            node = [int(np.uint64(xxhash.xxh64_intdigest(s.tobytes())).view(np.int64)) if len(s) else None for s in sets]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "mark": part["mark"].to_numpy(), "n_shingles": [len(s) for s in sets],
                "node": pd.array(node, "Int64"), "keys": [next(keys) if len(s) else None for s in sets],
            })


class _Forest:
    def __init__(self, n: int):
        self.root, self.links = np.arange(n), []

    def join(self, i: int, js: np.ndarray) -> None:
        for j in js:
            if self.root[i] != self.root[j]:
                self.links.append((i, int(j)))
                self.root[self.root == self.root[j]] = self.root[i]


def tree_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets joined, directly or not, by similar pairs."""
    order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(size)])
    forest = _Forest(len(sets))

    def check(i: int, js: np.ndarray) -> int:
        js = js[forest.root[js] != forest.root[i]]
        js = js[(100 * np.minimum(size[js], size[i]) >= PERCENT * np.maximum(size[js], size[i]))]
        if not len(js):
            return 0
        rows = np.concatenate([flat[starts[j]:starts[j + 1]] for j in js])
        at = np.minimum(np.searchsorted(sets[i], rows), size[i] - 1)
        both = np.add.reduceat((sets[i][at] == rows).astype(np.int64), np.concatenate([[0], np.cumsum(size[js])[:-1]]))
        found = js[100 * both >= PERCENT * (size[i] + size[js] - both)]
        forest.join(i, found)
        return len(found)

    idle, everyone = 0, np.arange(len(sets))
    for i in everyone:  # large groups of copies hang together by a few of their members
        if idle < 8 and (forest.root == forest.root[i]).sum() == 1:
            idle = 0 if check(i, everyone) else idle + 1
    bits = np.zeros((len(sets), BITS), bool)
    bits[np.repeat(everyone, size), (flat % np.uint64(BITS)).astype(int)] = True
    maps = np.packbits(bits, axis=1).view(np.uint64)
    levels = [(maps, size, size, size - bits.sum(axis=1))]
    while len(levels[-1][0]) > 1:
        m, low, high, hidden = levels[-1]
        cut = np.arange(0, len(m), FANOUT)
        levels.append((np.bitwise_or.reduceat(m, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut), np.maximum.reduceat(hidden, cut)))
    work = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while work:
        level, a, b = work.pop()
        m, low, high, hidden = levels[level]
        most = np.bitwise_count(m[a] & m[b]).sum(axis=1) + np.minimum(hidden[a], hidden[b])
        fits = (100 * high[a] >= PERCENT * low[b]) & (100 * high[b] >= PERCENT * low[a])
        fits &= most * (100 + PERCENT) >= PERCENT * (low[a] + low[b])
        if level:
            cut = np.arange(0, len(sets), FANOUT**level)
            first, last = np.minimum.reduceat(forest.root, cut), np.maximum.reduceat(forest.root, cut)
            fits &= ~((first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b]))
        a, b = a[fits], b[fits]
        if not level:
            for i in np.unique(a):
                check(i, b[(a == i) & (b != i)])
            continue
        n = len(levels[level - 1][0])
        for x, y in zip(a, b):
            p, q = (v.ravel() for v in np.meshgrid(np.arange(x * FANOUT, min(n, (x + 1) * FANOUT)), np.arange(y * FANOUT, min(n, (y + 1) * FANOUT))))
            work.append((level - 1, p[p <= q], q[p <= q]))
    return [(order[i], order[j]) for i, j in forest.links]


def _join_family(rows: pd.DataFrame) -> pd.DataFrame:
    words = _Hashes()
    sets = [shingle_set(t, words) for t in rows["text"]]
    nodes = rows["node"].to_numpy()
    return pd.DataFrame([(nodes[i], nodes[j]) for i, j in tree_links(sets)], columns=["a", "b"], dtype="int64")


def _rooted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` (hash of the text), ``n_shingles`` and ``root`` (one for each
    component, null without shingles) of every row of ``docs``."""
    spark, place = docs.sparkSession, fresh_dir(docs.sparkSession, "near-duplicates")
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    docs.mapInPandas(_sketch, f"doc_id {kind}, mark long, n_shingles long, node long, keys array<long>").write.parquet(f"{place}/sketch")
    sketch = spark.read.parquet(f"{place}/sketch")
    nodes = sketch.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "mark")).alias("first"), F.min("keys").alias("keys"))
    keys = nodes.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").select("key", "hub")
    family = connected_components(keys.join(shared, "key").select("node", "hub"))
    sizes = family.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    member = family.join(sizes, "root").join(nodes.select("node", "first"), "node")
    is_first = (docs.mark == F.col("first.mark")) & docs.doc_id.eqNullSafe(F.col("first.doc_id"))
    member = docs.join(member, is_first).select("node", "root", "blocks", "text")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    meets = F.when(F.col("blocks") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own), lambda b: F.concat_ws("-", F.least(b, own), F.greatest(b, own))))
    blocks = member.select("node", "root", "text", F.explode(meets).alias("pair"))
    links = blocks.groupBy("root", "pair").applyInPandas(_join_family, "a long, b long")
    linked = connected_components(links)
    return sketch.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node")).select("doc_id", "mark", "n_shingles", "root")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest ``doc_id`` that links
    lead to) of every row of ``docs``."""
    named = _rooted(docs)
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each component (that of its smallest ``doc_id``), all columns kept.
    Different texts under one ``doc_id`` count as different documents."""
    rows = _rooted(docs).where("doc_id is not null")
    first = rows.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "mark")).alias("first")).select("first.*")
    kept = first.union(rows.where("root is null").select("doc_id", "mark")).toDF("kept_id", "kept_mark")
    ids = docs.join(kept, (F.col("doc_id") == F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_mark")), "left_semi")
    return ids.dropDuplicates(["doc_id", "text"]).select(docs.columns).unionByName(docs.where("doc_id is null"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate component."""
    return near_duplicate_components(read_table(spark, root, "documents"))
