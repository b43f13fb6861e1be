"""Periodic runs of words (``a b c a b c a b c a b c``): finding and collapsing them.

A run is a stretch of words whose smallest period is q (words q apart are identical), at
least ``max(6, 4 * q)`` words long, that no neighbouring word extends. Two copies of such a
run, q apart, overlap in at least 3 * q words. So for periods from 2^j to 2^(j+1) - 1 the
grams of 3 * 2^j words (5 for period 1) are indexed: each run holds one that occurs again
exactly q words on. Such a pair of occurrences is a seed on the diagonal of lag q. It is
extended both ways until words differ, and a table of the furthest word covered on each lag
skips the seeds that an earlier extension has passed.

Grams are named by doubling (a gram of 2n words is a pair of n-word grams), within one
document, and a gram found once drops out, so most texts end after a few steps. Only the
next occurrence of a gram counts: work grows as n log n, however often a word repeats.

A null, empty or wordless text has no runs and collapses to an empty text. Texts are
handled whole; memory grows with the longest one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SLICE_WORDS = 200_000  # texts are handled together up to about this many words
RUNS = "array<struct<start:long,length:long,period:long>>"


def _name(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the pairs of grams ``left[i]``, ``right[i]``; -1 for a pair found once."""
    out = np.full(len(left), -1)
    live = np.flatnonzero((left >= 0) & (right >= 0))
    if len(live):
        pair = left[live] * (right.max() + 1) + right[live]
        _, name, found = np.unique(pair, return_inverse=True, return_counts=True)
        out[live] = np.where(found[name] > 1, name, -1)
    return out


def _seeds(gram: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose gram occurs next ``low`` to ``2 * low - 1`` words on, and those lags."""
    at = np.flatnonzero(gram >= 0)
    at = at[np.argsort(gram[at], kind="stable")]
    lag = np.where(gram[at[1:]] == gram[at[:-1]], at[1:] - at[:-1], 0)
    near = (lag >= low) & (lag < 2 * low)
    return at[:-1][near], lag[near]


def _extent(same: np.ndarray, other: np.ndarray) -> int:
    """How many words agree from the start of both arrays."""
    n, step, end = 0, 64, min(len(same), len(other))
    while n < end:
        to = min(n + step, end)
        differ = np.flatnonzero(same[n:to] != other[n:to])
        if len(differ):
            return n + int(differ[0])
        n, step = to, step * 2
    return end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, non-negative numbers in which
    equal words of one text are equal and those of different texts differ."""
    def shifted(gram: np.ndarray, by: int) -> np.ndarray:
        return np.r_[gram[by:], np.full(min(by, len(gram)), -1)]

    runs, grams, low = [], [_name(words, np.zeros(len(words), int))], 1  # grams[j]: of 2^j words
    backwards = words[::-1]
    while True:
        while len(grams) < low.bit_length() + 2:
            grams.append(_name(grams[-1], shifted(grams[-1], 2 ** (len(grams) - 1))))
        longer, rest = (grams[2], grams[0]) if low == 1 else (grams[low.bit_length()], grams[low.bit_length() - 1])
        gram = _name(longer, shifted(rest, 4 if low == 1 else 2 * low))
        if not (gram >= 0).any():
            return sorted(runs)
        places, lags = _seeds(gram, low)
        covered: dict[int, int] = {}
        order = np.lexsort((places, lags))
        for at, lag in zip(places[order].tolist(), lags[order].tolist()):
            if at < covered.get(lag, 0):
                continue
            end = at + _extent(words[at:], words[at + lag:])
            start = at - _extent(backwards[len(words) - at:], backwards[len(words) - at - lag:])
            covered[lag] = end
            if end - start + lag >= max(6, 4 * lag):
                runs.append((start, end - start + lag, lag))
        low *= 2


def runs_of_texts(texts: list[str | None]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Per text its runs, by start and period, and the text without repeats: words that lie
    in a run after its first period go, the others are joined by one space."""
    split = [WORD.findall(text or "") for text in texts]
    sizes = np.array([len(x) for x in split], int)
    ends = np.cumsum(sizes)
    codes = pd.factorize(np.array([w for x in split for w in x], object))[0]
    owner = np.repeat(np.arange(len(split)), sizes)
    own = np.unique(owner * (codes.max(initial=0) + 1) + codes, return_inverse=True)[1]
    dropped, found = np.zeros(len(codes) + 1, int), [[] for _ in split]
    for start, length, period in find_runs(own):
        text = owner[start]
        found[text].append((start - int(ends[text] - sizes[text]), length, period))
        dropped[start + period] += 1
        dropped[start + length] -= 1
    kept = np.cumsum(dropped)[:-1] == 0
    return [(runs, " ".join(w for w, keep in zip(x, kept[end - len(x):end]) if keep)) for runs, x, end in zip(found, split, ends.tolist())]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` (see ``runs_of_texts``); input columns of
    these names are replaced."""
    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out, part, size = [], [], 0
            for text in texts:
                part.append(text)
                size += len(text or "") // 6
                if size > SLICE_WORDS:
                    out += runs_of_texts(part)
                    part, size = [], 0
            out += runs_of_texts(part)
            yield pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in out], "collapsed": [x for _, x in out]})

    kept = [F.col(f"doc.{c}") for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(F.struct("*").alias("doc"), search("text").alias("found")).select(*kept, "found.*")
