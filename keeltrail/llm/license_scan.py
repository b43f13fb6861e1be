"""License notices found in texts by patience alignment.

Stretches of a text with enough of a template's words are aligned with it: words that
occur once in both anchor the alignment, their longest increasing subsequence is kept,
and the gaps between anchors are aligned in the same way. Coverage is the share of the
template's words that are matched; notices below the threshold are left out, and so are
those whose telling phrases (a licence's name and version) do not stand unbroken.

Texts without a notice, and null texts, give no row; a repeated notice gives a row each;
of notices that overlap, the one with the most matched words counts.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keeltrail.session import read_table

COVERAGE = 0.8


class Template(NamedTuple):
    license: str
    text: str
    telling: tuple[str, ...] = ()  # phrases that must stand unbroken, such as name and version


#: Opening sentences, which often stand without the rest of their licence.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "reserved": "All rights reserved.",
}

#: What tells a whole text from others that hold nearly all of its words.
TELLING = {
    "BSD-3-Clause": ("endorse or promote products derived from",),
    "BSD-4-Clause": ("must display the following acknowledgement",),
    "GPL-3.0": ("Use with the GNU Affero General Public License",),
}

VERBS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under")

#: Names by which notices of one sentence call a licence.
NAMES = {
    "MIT notice": ["the MIT License", "MIT"],
    "ISC": ["the ISC License", "ISC"],
    "BSD": ["the BSD License", "BSD"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"],
    "Apache": ["the Apache License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0-1.0"],
}
for _license, _versions in {"Apache": ("1.0", "1.1", "2.0"), "MPL": ("1.0", "1.1", "2.0")}.items():
    _name = {"Apache": "Apache", "MPL": "Mozilla Public"}[_license]
    for _v in _versions:
        NAMES[f"{_license}-{_v}"] = [f"the {_name} License, Version {_v}", f"the {_name} License {_v}", f"the {_name} License v{_v}", f"{_license} {_v}", f"{_license}-{_v}"]
NAMES["MPL"] = ["the Mozilla Public License", "the MPL"]
for _license, _name, _versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
    NAMES.setdefault(_license, [f"the {_license}"]).append(f"the GNU {_name} Public License")
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        NAMES[f"{_license}-{_full}"] = [f"the GNU {_name} Public License{x}{y}" for x in (", version ", " v", " ") for y in {_v, _full}] + [
            f"the {x}{_license}{y}{z}" for x in ("", "GNU ") for y in (", version ", " v", "v", " ") for z in {_v, _full}] + [f"{_license}-{_full}{x}" for x in ("", "-only", "-or-later")]
for _parts in ("", "-SA", "-NC", "-ND", "-NC-SA", "-NC-ND"):
    _long = "Attribution" + _parts.replace("-SA", "-ShareAlike").replace("-NC", "-NonCommercial").replace("-ND", "-NoDerivatives")
    for _v in ("", "1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-BY{_parts}-{_v}".strip("-")] = [f"CC BY{_parts} {_v}", f"CC-BY{_parts}-{_v}".strip("-"), f"a Creative Commons {_long} {_v}"]


def all_templates() -> list[Template]:
    """Whole licences (the files in ``licenses``), their opening sentences and short notices."""
    out = [Template(name, text, (text,) if name == "reserved" else ()) for name, text in TEMPLATES.items()]
    for file in (files("keeltrail.llm") / "licenses").iterdir():
        if file.name.endswith(".txt"):
            name = file.name.removesuffix(".txt")
            out.append(Template(name, file.read_text("utf-8"), TELLING.get(name, ())))
    out.append(Template("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007", ("GNU Affero General Public License Version 3",)))
    for name, kind, versions in (("GPL", "General", "123"), ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
        opening = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the Free Software Foundation"
        out.append(Template(name, opening, (f"GNU {kind} Public License",)))
        for v in versions:
            full = v if "." in v else f"{v}.0"
            out.append(Template(f"{name}-{full}", f"{opening}, either version {v} of the License, or (at your option) any later version.", (f"GNU {kind} Public License", f"version {v} of the License")))
    for name, called in NAMES.items():
        for x in called:
            bare = x.removeprefix("the ").removeprefix("a ")
            out += [Template(name, f"{verb} {x}", (bare, "under")) for verb in VERBS]
            if " " not in x:
                out.append(Template(name, f"SPDX-License-Identifier: {x}", (x, "SPDX-License-Identifier")))
    return out


def words(text: str) -> list[str]:
    return [w.strip("\"'(),.:;") for w in text.lower().split()]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matched positions of ``a`` and ``b``, both increasing."""
    out, work = [], [(0, len(a), 0, len(b))]
    while work:
        a0, a1, b0, b1 = work.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        once, other = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if other[w] == 1}
        pairs = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if once[w] == 1 and w in place]
        ends, tops, before = [], [], []
        for n, (_, j) in enumerate(pairs):
            k = bisect_left(ends, j)
            before.append(tops[k - 1] if k else -1)
            ends[k:k + 1], tops[k:k + 1] = [j], [n]
        kept, n = [], tops[-1] if tops else -1
        while n >= 0:
            kept.append(pairs[n])
            n = before[n]
        if kept:
            out += kept
            edges = [(a0 - 1, b0 - 1), *reversed(kept), (a1, b1)]
            work += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k > i + 1 and m > j + 1]
    return sorted(out)


def places(text: list[str], phrase: list[str]) -> list[int]:
    return [i for i, w in enumerate(text) if w == phrase[0] and text[i:i + len(phrase)] == phrase]


def notices(text: list[str], template: list[str], least: float = COVERAGE, telling: Sequence[list[str]] = ()) -> Iterator[tuple[int, int, float]]:
    """First word, end and coverage of each stretch of ``text`` that holds ``template``
    and, unbroken, each ``telling`` phrase of it."""
    n = len(template)
    need, more, start = math.ceil(least * n - 1e-9), n // 4 + 1, 0
    if not n or len(text) < need:
        return
    if telling:
        size, k = len(telling[0]), places(template, telling[0])[0]
        for at in places(text, telling[0]):
            if at < start:
                continue
            low, after = max(start, at - k - more), at + size
            found = [(low + i, j) for i, j in align(text[low:at], template[:k])]
            found += [(at + i, k + i) for i in range(size)]
            found += [(after + i, k + size + j) for i, j in align(text[after:after + n - k - size + more], template[k + size:])]
            spot = {j: i for i, j in found}
            if len(found) >= need and all(any(j in spot and all(spot.get(j + x) == spot[j] + x for x in range(len(p))) for j in places(template, p)) for p in telling[1:]):
                first, start = found[0][0], found[-1][0] + 1
                yield first, start, len(found) / n
        return
    parts = set(template)
    here = np.cumsum([0, *(w in parts for w in text)])
    span = min(n + more, len(text))
    for at in np.flatnonzero(here[span:] - here[:len(here) - span] >= need).tolist():
        if at < start:
            continue
        found = align(text[at:at + 2 * span - need], template)
        if len(found) >= need:
            first, start = at + found[0][0], at + found[-1][0] + 1
            yield first, start, len(found) / n
        else:
            start = at + need - len(found)  # each step on adds one matched word at most


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, least: float = COVERAGE) -> DataFrame:
    """``doc_id``, ``license``, ``first_word``, ``end_word`` and ``coverage`` of each notice."""
    known = [(t.license, words(t.text), [words(p) for p in t.telling]) for t in (all_templates() if templates is None else templates)]
    uses = Counter(w for *_, telling in known for w in {w for p in telling for w in p})
    by_word, rest = defaultdict(list), []
    for name, template, telling in known:
        if telling:
            needed = {w for p in telling for w in p}
            by_word[min(needed, key=lambda w: (uses[w], w))].append((name, template, telling, needed))
        else:
            rest.append((name, template, telling, Counter(template)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                split = words(text or "")
                distinct, found = set(split), []
                tries = [t for w in by_word.keys() & distinct for t in by_word[w] if t[3] <= distinct]
                tries += [t for t in rest if len(split) >= least * len(t[1]) - 1e-9 and sum(t[3][w] for w in t[3].keys() - distinct) <= (1 - least) * len(t[1]) + 1e-9]
                for name, template, telling, _ in tries:
                    found += [(name, *x, round(x[2] * len(template))) for x in notices(split, template, least, telling)]
                found.sort(key=lambda x: (-x[4], -x[3], x[2] - x[1], x[1], x[0]))
                firsts, ends = [], []
                for name, first, end, share, _ in found:
                    i = bisect_left(firsts, end)
                    if not i or ends[i - 1] <= first:
                        firsts.insert(i, first)
                        ends.insert(i, end)
                        out.append((doc_id, name, first, end, share))
            yield pd.DataFrame(out, columns=["doc_id", "license", "first_word", "end_word", "coverage"])

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, license string, first_word long, end_word long, coverage double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in every document."""
    return scan_licenses(read_table(spark, root, "documents"))
