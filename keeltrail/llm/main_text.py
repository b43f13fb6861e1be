"""Main text of web pages, chosen block by block by a recurrent labeller.

A page is a sequence of blocks (text between block-level tags). A bidirectional LSTM
reads each block's tag path and hashed words, with the whole page as context, and
keeps or drops it. It learns from pages whose own markup tells article from frame,
with frame blocks of other kinds (comments, notices, sidebars, forms) mixed in.

Null, empty or frame-only pages give an empty text. Scripts, styles and comments are
never text; broken markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.session import read_table

PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<![^>]*>|([^<]+|<)", re.S | re.I)
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark picture q s samp small source span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
FRAME = [
    ("nav",), ("header",), ("footer",), ("aside",), ("form",), ("menu",), ("button",), *(("div", x) for x in (
        "ad", "advert", "ads", "sponsored", "promo", "banner", "sidebar", "menu", "header", "footer", "cookie", "notice", "consent",
        "newsletter", "subscribe", "related", "share", "social", "breadcrumb", "comment", "comments", "login")), ("section", "comments"), ("ul", "menu"),
]
BODY = [("article",), ("main",), ("div", "content"), ("div", "article"), ("div", "post"), ("section", "content")]
TAGS, WORDS, HIDDEN = 192, 32, 24
TRAIN_PAGES, ROUNDS, LONGEST = 200, 12, 60


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """Tag path and text of each block, in page order."""
    out, path, text = [], [], []

    def close() -> None:
        whole = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if whole:
            out.append((tuple(x for names in path for x in names), whole))

    for m in PIECE.finditer(page or ""):
        if m[5]:
            text.append(m[5])
        elif m[3]:
            tag = m[3].lower()
            if tag in INLINE:
                continue
            close()
            if m[2]:
                at = next((i for i in range(len(path) - 1, -1, -1) if path[i][0] == tag), None)
                if at is not None:
                    del path[at:]
            elif tag not in VOID and not m[4].endswith("/"):
                if tag in ("p", "li") and path and path[-1][0] == tag:
                    path.pop()
                path.append((tag, *(w for r in ROLE.findall(m[4]) for w in re.split(r"[\s_-]+", r.lower()) if w)))
    close()
    return out


@lru_cache(100_000)
def _tag_cells(path: tuple[str, ...]) -> list[int]:
    return [xxhash.xxh32_intdigest(name) % TAGS for name in path]


@lru_cache(500_000)
def _word_cell(word: str) -> int:
    return xxhash.xxh32_intdigest(word.lower()) % WORDS


def features(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    x = np.zeros((len(page), TAGS + WORDS + 2), np.float32)
    for i, (path, text) in enumerate(page):
        x[i, _tag_cells(path)] = 1
        words = text.split(" ")
        x[i, TAGS:-2] = np.bincount([_word_cell(w) for w in words], minlength=WORDS) / len(words)
        x[i, -2:] = np.log1p(len(text)) / 8, 1
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """One LSTM per direction and a logistic output on both states."""

    def __init__(self, seed: int = 7):
        draw, n = np.random.default_rng(seed), TAGS + WORDS + 2
        self.p = {f"{k}{d}": draw.normal(0, s, shape).astype(np.float32) for d in "fb" for k, s, shape in (("W", 0.1, (n, 4 * HIDDEN)), ("U", 0.15, (HIDDEN, 4 * HIDDEN)))}
        self.p["V"] = draw.normal(0, 0.1, (2 * HIDDEN, 1)).astype(np.float32)
        self.p["c"] = np.zeros(1, np.float32)

    def _run(self, x: np.ndarray, mask: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        h = c = np.zeros((len(x), HIDDEN), np.float32)
        z, out, kept = x @ self.p["W" + d], np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1] - 1, -1, -1):
            i, f, o, g = np.split(z[:, t] + h @ self.p["U" + d], 4, axis=1)
            i, f, o, g, m = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g), mask[:, t, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, new, m))
            h, c = m * o * np.tanh(new), m * new
            out[:, t] = h
        return out, kept

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, mask, d)[0] for d in "fb"], axis=2)
        return _sigmoid(both @ self.p["V"] + self.p["c"])[:, :, 0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        runs = {d: self._run(x, mask, d) for d in "fb"}
        both = np.concatenate([runs[d][0] for d in "fb"], axis=2)
        err = ((_sigmoid(both @ self.p["V"] + self.p["c"])[:, :, 0] - y) * mask / mask.sum())[:, :, None]
        grads = {"V": (both * err).sum(axis=(0, 1))[:, None], "c": err.sum(keepdims=True).ravel()}
        back = err @ self.p["V"].T
        for k, d in enumerate("fb"):
            dh = dc = np.zeros((len(x), HIDDEN), np.float32)
            dz, du = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(self.p["U" + d])
            for t, h, c, i, f, o, g, new, m in reversed(runs[d][1]):
                dh, th = m * (dh + back[:, t, k * HIDDEN:(k + 1) * HIDDEN]), np.tanh(new)
                dn = m * dc + dh * o * (1 - th**2)
                dz[:, t] = np.concatenate([dn * g * i * (1 - i), dn * c * f * (1 - f), dh * th * o * (1 - o), dn * i * (1 - g**2)], axis=1)
                du += h.T @ dz[:, t]
                dh, dc = dz[:, t] @ self.p["U" + d].T, dn * f
            grads |= {"U" + d: du, "W" + d: np.einsum("ntd,ntz->dz", x, dz, optimize=True)}
        return grads


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), TAGS + WORDS + 2), np.float32)
    for i, page in enumerate(pages):
        x[i, :len(page)] = page
    return x, x[:, :, -1].copy()


def train_labeller(pages: list[str]) -> BlockLabeller:
    """Learn from pages with an ``article`` or ``main`` element."""
    draw, model, rows = np.random.default_rng(11), BlockLabeller(), []
    frame = {x for names in FRAME for x in names} - {"div", "ul", "section"}
    read = [b for b in map(blocks, pages) if any({"article", "main"} & set(p) for p, _ in b)]
    for page in read:
        for variant in range(2):
            seq = [(p, t, float(bool({"article", "main"} & set(p)) and not frame & set(p))) for p, t in page[:LONGEST]]
            if variant:
                body = BODY[draw.integers(len(BODY))]
                seq = [(tuple(n for x in p for n in (body if x in ("article", "main") else (x,))), t, y) for p, t, y in seq]
            for _ in range(draw.integers(0, 6)):
                extra, at = FRAME[draw.integers(len(FRAME))], int(draw.integers(0, len(seq) + 1))
                other = read[draw.integers(len(read))]
                outer = seq[at - 1][0] if at and draw.random() < 0.5 else ("html", "body")
                seq[at:at] = [((*outer, *extra, "p"), other[draw.integers(len(other))][1], 0.0) for _ in range(draw.integers(1, 4))]
            rows.append((features([s[:2] for s in seq]), np.array([s[2] for s in seq], np.float32)))
    rows.sort(key=lambda r: len(r[0]))
    batches = [rows[i:i + 16] for i in range(0, len(rows), 16)]
    mean, square, step = {k: 0.0 for k in model.p}, {k: 0.0 for k in model.p}, 0
    for _ in range(ROUNDS):
        for b in draw.permutation(len(batches)):
            x, mask = _padded([r[0] for r in batches[b]])
            y, step = np.zeros(mask.shape, np.float32), step + 1
            for i, r in enumerate(batches[b]):
                y[i, :len(r[1])] = r[1]
            for k, g in model.gradients(x, mask, y).items():
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                model.p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, train_pages: int = TRAIN_PAGES) -> DataFrame:
    """``pages`` with ``text``. The labeller learns from at most ``train_pages`` pages
    (lowest hash of the id); every page is read whole."""
    some = pages.where("html is not null").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(train_pages)
    read = pages.join(F.broadcast(some.distinct()), "page_id").orderBy("page_id").select("html")
    model = train_labeller([r.html for r in read.collect()])

    @F.pandas_udf("string")
    def text(htmls: pd.Series) -> pd.Series:
        out = np.full(len(htmls), "", object)
        for start in range(0, len(htmls), 1000):
            part = [blocks(h) for h in htmls.iloc[start:start + 1000]]
            order = sorted((i for i, b in enumerate(part) if b), key=lambda i: len(part[i]))
            while order:
                now = order[:max(1, min(64, 4000 // len(part[order[min(63, len(order) - 1)]])))]
                del order[:len(now)]
                keep = model.chances(*_padded([features(part[i]) for i in now])) > 0.5
                for i, yes in zip(now, keep):
                    out[start + i] = "\n".join(t for (_, t), y in zip(part[i], yes) if y)
        return pd.Series(out)

    return pages.drop("text").withColumn("text", text("html"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
