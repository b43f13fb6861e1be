"""Order-independent document fingerprints: a homomorphic multiset hash.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is the
sum of its paragraphs' vectors modulo 2^16. Equal multisets of paragraphs have equal
fingerprints, and a paragraph is inserted or deleted by adding or subtracting its
vector. The first lanes are dense digest lanes, for equality; the others are a signed
sketch of the paragraph's word triples, whose inner product estimates likeness.

Null counts as empty text; an empty text has the zero fingerprint.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from keeltrail.session import read_table

DENSE, SKETCH = 32, 512
RANGE_ROWS, FEWEST = 20_000, 64  # ranges of ids that are ordered apart
SLICE_CHARS = 500_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
BASE, UNBASE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 2**64)
BYTES = np.random.default_rng(17).integers(0, 2**64, 256, np.uint64)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """One vector per text: ``DENSE`` digest lanes, then ``SKETCH`` likeness lanes.

    Words and short lines are hashed as polynomials of their bytes, for all texts at once."""
    out = np.zeros((len(texts), DENSE + SKETCH), np.uint16)
    full = [i for i, text in enumerate(texts) if text]
    if not full:
        return out
    raw = [texts[i].encode() for i in full]
    lines = [r.split(b"\n") for r in raw]
    sizes = np.array([len(x) for x in lines])
    digests = np.frombuffer(b"".join(hashlib.sha512(x).digest() for some in lines for x in some), np.uint16).reshape(-1, DENSE)
    out[full, :DENSE] = np.add.reduceat(digests, np.cumsum(sizes) - sizes, axis=0, dtype=np.uint16)

    flat = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(len(flat), x, np.uint64)]) for x in (BASE, UNBASE))
    sums = np.r_[np.uint64(0), np.cumsum(BYTES[flat] * up[:-1])]
    edges = np.flatnonzero(np.diff(~SPACE[flat], prepend=False))
    first, end = edges[::2], edges[1::2]
    h = (sums[end] - sums[first]) * down[first]
    newline = flat == 10
    line, ends = np.cumsum(newline)[first], np.flatnonzero(newline)
    begins, owner = np.r_[0, ends[:-1] + 1], np.repeat(np.arange(len(full)), sizes)
    held = np.bincount(line, minlength=len(ends))
    short, inside = np.flatnonzero((held > 0) & (held < 3)), line[:-2] == line[2:]
    triples = ((h[:-2] * GOLDEN ^ h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:])[inside]
    g = np.r_[triples, (sums[ends[short]] - sums[begins[short]]) * down[begins[short]]] * GOLDEN
    cell = owner[np.r_[line[:-2][inside], short]] * SKETCH + (g >> np.uint64(40)).astype(np.int64) % SKETCH
    lanes = np.bincount(cell, np.where(g >> np.uint64(63), 1, -1), len(full) * SKETCH)
    out[full, DENSE:] = lanes.astype(np.int64).astype(np.uint16).reshape(-1, SKETCH)
    return out


def fingerprint(text: str | None) -> np.ndarray:
    """The vector of one text."""
    return fingerprints([text])[0]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: the estimated share of word triples in common; 1 for equal fingerprints."""
    if np.array_equal(a, b):
        return 1.0
    x, y = a[DENSE:].view(np.int16).astype(float), b[DENSE:].view(np.int16).astype(float)
    return float(np.clip(2 * (x @ y) / max(x @ x + y @ y, 1), 0, 1))


def _in_slices(texts: list[str]) -> np.ndarray:
    """``fingerprints`` of any number of texts, about ``SLICE_CHARS`` characters at once."""
    out, part, size = [np.zeros((0, DENSE + SKETCH), np.uint16)], [], 0
    for text in texts:
        if part and size + len(text) > SLICE_CHARS:
            out.append(fingerprints(part))
            part, size = [], 0
        part.append(text)
        size += len(text)
    return np.concatenate([*out, fingerprints(part)])


def _range_of(place: Column, cuts: list[int]) -> Column:
    """The number of ``cuts`` (sorted) at or below ``place``: found in groups of cuts first,
    so that each row looks at about twice the root of their number."""
    size = math.isqrt(len(cuts)) + 1
    groups = [cuts[i:i + size] for i in range(0, len(cuts), size)]
    if not groups:
        return F.lit(0)
    array = lambda xs: F.array(*[F.lit(int(x)) for x in xs])
    group = F.size(F.filter(array([g[0] for g in groups]), lambda c: place >= c))
    inside = F.filter(F.get(F.array(*[array(g) for g in groups]), group - 1), lambda c: place >= c)
    return F.when(group == 0, 0).otherwise((group - 1) * size + F.size(inside))


def in_ranges(docs: DataFrame) -> DataFrame:
    """``docs`` dealt out by ``doc_id`` to ranges (``part``), whose number grows with the
    table. The first row of each range also goes, marked as a ``copy``, to the range before
    it (that of the first range to the last), so that every row finds its next one there.
    A null text becomes empty."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    ranges = max(docs.count() // RANGE_ROWS, FEWEST)
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    place = F.coalesce("doc_id", F.lit(-2**63))
    docs = docs.withColumn("part", _range_of(place, cuts)).withColumn("copy", F.lit(False))
    order = Window.orderBy("part")
    firsts = docs.groupBy("part").agg(F.min(place).alias("least"))  # a row per range
    firsts = firsts.select("least", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("before"))
    heads = docs.join(F.broadcast(firsts), place == F.col("least")).withColumn("part", F.col("before")).withColumn("copy", F.lit(True))
    return docs.unionByName(heads.select(docs.columns))


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of its text with the last quarter overwritten
    from the start of the next document (by ``doc_id``), and its likeness to that text and
    to the next document.

    Texts are shuffled once and then pass through each task in order, so a text and its
    next one are never copied into one row."""
    hexed = lambda x: x.tobytes().hex()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row, and its fingerprint, whose next one opens the next batch
        for batch in batches:
            prints = _in_slices(batch["text"].tolist())
            if last is not None:
                batch, prints = pd.concat([last[0], batch]), np.concatenate([last[1], prints])
            last = batch.iloc[-1:], prints[-1:]
            texts, copies = batch["text"].tolist(), batch["copy"].tolist()
            rows = [i for i in range(len(texts) - 1) if not copies[i]]
            edited = [texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][:len(texts[i]) // 4] for i in rows]
            after = _in_slices(edited)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[rows].astype("Int64"), "n_chars": [len(texts[i]) for i in rows],
                "edited_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in edited],
                "fingerprint": [hexed(prints[i]) for i in rows], "edited_fingerprint": [hexed(x) for x in after],
                "near_edited": [likeness(prints[i], x) for i, x in zip(rows, after)],
                "near_next": [likeness(prints[i], prints[i + 1]) for i in rows],
            })

    # The last row of every range is a copy, so a row is always followed by its next one.
    rows = in_ranges(docs.select("doc_id", "text")).repartition("part").sortWithinPartitions("part", "copy", "doc_id", "text")
    return rows.select("doc_id", "text", "copy").mapInPandas(run, COMPARED)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and likeness to an edited text and to the next document."""
    return compare_with_next(read_table(spark, root, "documents"))
