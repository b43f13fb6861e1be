"""A hidden Markov language model with exact text likelihoods.

Latent states emit word classes, and a class emits its words by their corpus counts:
P(text) = P(class sequence) x product of P(word | class). Classes follow from a word's
last letters, so unseen words have one too. Baum-Welch counts are summed across
partitions in every round; the scaled forward recursion gives the exact likelihood.

Texts are coded where they lie, in chunks with a vocabulary each; no text is shuffled.
Exact counts reach a chunk through a join on its vocabulary, never by a broadcast.

A null or empty text is the end token alone. Repeated rows are scored each.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.session import fresh_dir, read_table

STATES, CLASSES, ROUNDS = 8, 1024, 6
CHUNK_CHARS = 8_000_000
PIECE = 256  # training sequences are cut into pieces of this length
END = b"\n"  # no word holds white space


CODED = "chunk string, doc_ids array<long>, train array<boolean>, sizes array<long>, words binary, hashes array<long>, of array<int>, counts array<long>"


def _chunk(docs: list[tuple[int | None, str | None, bool]]) -> pd.DataFrame:
    """One row: documents coded as word numbers, and the vocabulary that these refer to."""
    ids, texts, train = zip(*docs)
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array([t or "" for t in texts], pa.large_string())))
    words, of_text = split.flatten(), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(words), 0)  # white space at an edge leaves an empty word
    coded, sizes = words.filter(real).dictionary_encode(), np.bincount(of_text.filter(real).to_numpy(), minlength=len(texts))
    names = [*coded.dictionary.cast(pa.large_binary()).to_pylist(), END]
    numbers = np.insert(coded.indices.to_numpy(), np.cumsum(sizes), len(names) - 1).astype(np.int32)
    return pd.DataFrame([{
        "chunk": uuid.uuid4().hex, "doc_ids": ids, "train": train, "sizes": sizes + 1, "words": numbers.tobytes(),
        "hashes": np.array([xxhash.xxh64_intdigest(w) for w in names], np.uint64).view(np.int64),
        "of": np.array([*(zlib.crc32(w[-4:]) % (CLASSES - 1) for w in names[:-1]), CLASSES - 1], np.int32),
        "counts": np.bincount(numbers[np.repeat(np.array(train, bool), sizes + 1)], minlength=len(names)),
    }])


def _code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    docs, chars = [], 0
    for batch in batches:
        for doc_id, text, train in zip(batch["doc_id"].astype(object), batch["text"], batch["train"]):
            docs.append((None if pd.isna(doc_id) else int(doc_id), text, bool(train)))
            chars += len(text or "")
            if chars >= CHUNK_CHARS:
                yield _chunk(docs)
                docs, chars = [], 0
    if docs:
        yield _chunk(docs)


def _texts(row: pd.Series) -> list[np.ndarray]:
    """The word numbers of each document of a chunk."""
    return np.split(np.frombuffer(row["words"], np.int32), np.cumsum(row["sizes"])[:-1])


def _batched(sequences: list[np.ndarray], cells: int = 400_000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length, longest first: their places, values and lengths."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    while order:
        now = order[:max(1, cells // len(sequences[order[0]]))]
        order = order[len(now):]
        size = np.array([len(sequences[i]) for i in now])
        x = np.zeros((size[0], len(now)), np.int64)
        for k, i in enumerate(now):
            x[:size[k], k] = sequences[i]
        yield np.array(now), x, size


def log_likelihoods(sequences: list[np.ndarray], start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Natural log probability of each class sequence, by the scaled forward recursion."""
    out = np.zeros(len(sequences))
    for places, x, size in _batched(sequences):
        a = np.tile(start, (len(places), 1))
        for t in range(len(x)):
            n = int(np.searchsorted(-size, -t, "left"))  # those longer than t come first
            a = (a[:n] if t == 0 else a[:n] @ move) * emit[x[t, :n]]
            scale = a.sum(axis=1)
            a /= scale[:, None]
            out[places[:n]] += np.log(scale)
    return out


def expected_counts(sequences: list[np.ndarray], start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> np.ndarray:
    """Baum-Welch counts of starts, moves and emissions, as one flat vector."""
    starts, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((CLASSES, STATES))
    start, move, emit = (m.astype(np.float32) for m in (start, move, emit))  # the steps are scaled, the sums are doubles
    for _, x, size in _batched(sequences, 200_000):
        live = np.arange(len(x))[:, None] < size
        e = np.where(live[:, :, None], emit[x], np.float32(1))
        a, scale = np.empty_like(e), np.ones(x.shape, np.float32)
        for t in range(len(x)):
            a[t] = (start if t == 0 else a[t - 1] @ move) * e[t]
            scale[t] = a[t].sum(axis=1)
            a[t] /= scale[t][:, None]
        b = np.ones(e.shape[1:], np.float32)
        for t in range(len(x) - 1, -1, -1):
            both = a[t] * b * live[t][:, None]
            both /= np.maximum(both.sum(axis=1, keepdims=True), np.float32(1e-30))
            a_before = a[t - 1] if t else None
            a[t] = both
            b = b * e[t] / scale[t][:, None]
            if t:
                moves += move * (a_before.T @ (b * live[t][:, None]))
            b = np.where(live[t][:, None], b @ move.T, np.float32(1))
        starts += a[0].sum(axis=0)
        for s in range(STATES):
            emits[:, s] += np.bincount(x.ravel(), a[:, :, s].ravel(), CLASSES)
    return np.concatenate([starts, moves.ravel(), emits.ravel()])


def _normal(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = counts + 0.01
    start, move, emit = np.split(counts, [STATES, STATES + STATES**2])
    move, emit = move.reshape(STATES, STATES), emit.reshape(CLASSES, STATES)
    return start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)


def train_states(coded: DataFrame, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch over every training document of ``coded``."""
    draw = np.random.default_rng(5)
    model = _normal(np.concatenate([np.ones(STATES), (np.eye(STATES) * 50 + 1).ravel(), draw.gamma(2.0, 1.0, CLASSES * STATES)]))
    for _ in range(rounds):

        def count(batches: Iterator[pd.DataFrame], model=model) -> Iterator[pd.DataFrame]:
            total = np.zeros(STATES + STATES**2 + CLASSES * STATES)
            for batch in batches:
                for _, row in batch.iterrows():
                    whole = [row["of"][w] for w, t in zip(_texts(row), row["train"]) if t]
                    total += expected_counts([c[i:i + PIECE] for c in whole for i in range(0, len(c), PIECE)], *model)
            yield pd.DataFrame({"cell": range(len(total)), "n": total})

        sums = coded.select("train", "sizes", "words", "of").mapInPandas(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(STATES + STATES**2 + CLASSES * STATES)
        total[sums["cell"]] = sums["n"]
        model = _normal(total)
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, boolean ``train``): ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` (smoothed word frequencies) and
    ``score`` (this model), both as log10 probabilities."""
    spark, place = docs.sparkSession, fresh_dir(docs.sparkSession, "markov-lm")
    docs.select("doc_id", "text", "train").mapInPandas(_code, CODED).write.option("compression", "zstd").parquet(f"{place}/coded")
    coded = spark.read.parquet(f"{place}/coded")
    entries = coded.select("chunk", F.posexplode(F.arrays_zip("hashes", "of", "counts")).alias("at", "e"))
    entries = entries.select("chunk", "at", F.col("e.hashes").alias("hash"), F.col("e.of").alias("of"), F.col("e.counts").alias("n"))
    entries.groupBy("hash").agg(F.min("of").alias("of"), F.sum("n").alias("c")).write.parquet(f"{place}/counts")
    counts = spark.read.parquet(f"{place}/counts")
    sums = counts.where("c > 0").groupBy("of").agg(F.sum("c").alias("n"), F.count("*").alias("v")).toPandas()
    n, v = np.zeros(CLASSES), np.zeros(CLASSES)
    n[sums["of"]], v[sums["of"]] = sums["n"], sums["v"]
    model = train_states(coded)

    def score(rows: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        row, c = rows.iloc[0], np.zeros(len(words))
        c[words["at"]] = words["c"]
        of, texts = row["of"], _texts(row)
        base = np.log10((c + 0.5) / (n.sum() + 0.5 * (v.sum() + 1)))
        inside = np.log10((c + 0.5) / (n[of] + 0.5 * (v[of] + 1)))
        paths = log_likelihoods([of[w] for w in texts], *model) / np.log(10)
        return pd.DataFrame({
            "doc_id": pd.Series(row["doc_ids"]).astype("Int64"),
            "train": row["train"], "n_tokens": row["sizes"], "n_known": [int((c[w] > 0).sum()) for w in texts], "train_tokens": int(n.sum()),
            "base_score": [base[w].sum() for w in texts], "score": [inside[w].sum() + p for w, p in zip(texts, paths)],
        })

    known = entries.select("chunk", "at", "hash").join(counts.select("hash", "c"), "hash").select("chunk", "at", "c")
    out = "doc_id long, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    # Read again, so that both sides of the grouping have columns of their own.
    texts = spark.read.parquet(f"{place}/coded").select("chunk", "doc_ids", "train", "sizes", "words", "of")
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(score, out)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability; a fifth of the documents is held out of training."""
    train = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(True))
    scored = score_texts(read_table(spark, root, "documents").select("doc_id", "text", train.alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
