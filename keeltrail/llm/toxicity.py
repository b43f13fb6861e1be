"""Toxicity scoring of texts restored from disguise.

Disguised words (``1d10t``, ``i d i o t``, ``idiooot``) are read as character lattices:
a symbol may stand for the letters it resembles or for nothing, and a repeated letter
may be dropped. A character bigram model of the corpus picks the likeliest path
(Viterbi, for all such words of a batch at once). Where a mark of toxic texts runs
across spaces (``mor on``, ``y o u m o r o n``), a second lattice, over word boundaries,
weighs the words seen in the corpus. The restored text is scored by
words and word beginnings that mark toxic documents, chosen one by one by how much
of the not yet explained labels each explains.

A null, empty or unmarked text gets the share of toxic documents that no mark explains;
repeated labels of one document count as toxic if any is; without labels every score is 0.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.session import read_table, shared_dir

LETTERS = "abcdefghijklmnopqrstuvwxyzáàâäçéèêëíîïñóôöúùûüß"
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "li", "+": "t"}
SILENT = -3.0  # log weight of dropping a character
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+])(?:\s+(?:[^\W_]|[@$!|+]))+(?!\S)")
PUNCTUATED = re.compile(r"[,;:/.\-_](?<=[^\W\d_]{2}.)[,;:/.\-_]*(?=[^\W\d_]{2})")  # as good as a space
DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[\W\d_].*[^\W\d_]|.*[\d@$!|+]|.*(.)\1\1)")
REPEATED = re.compile(r"(.)\1\1")
TRIM = ".,;:?!\"'()[]{}#%&*<>$|"
EDGES = "".join(c for c in TRIM if c not in LOOKS_LIKE)
BEGINNINGS = (4, 5, 6)
KEPT_WORDS = 150_000  # readings and scores remembered by a task
PIECE, OVERLAP = 192, 64  # characters of a long run read at once, and shared with the next piece
UNKNOWN, LETTER = -6.0, -3.0  # log weight of a word never seen, and of each of its letters
RAREST = -15.0  # log share of the corpus below which a word counts as never seen


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after a letter (last row: at a word's start),
    from every text."""
    n = len(LETTERS)
    table = np.full(0x250, n, np.int64)
    table[[ord(c) for c in LETTERS]] = range(n)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((n + 1) ** 2, np.int64)
        for batch in batches:
            for text in batch["text"].dropna():
                code = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
                code = table[np.minimum(code, len(table) - 1)]
                sums += np.bincount(code[:-1] * (n + 1) + code[1:], minlength=len(sums))
        yield pd.DataFrame({"pair": range(len(sums)), "seen": sums})

    rows = docs.select("text").mapInPandas(run, "pair int, seen long").groupBy("pair").agg(F.sum("seen").alias("seen")).collect()
    seen = np.zeros((n + 1) ** 2)
    for r in rows:
        seen[r.pair] = r.seen
    seen = seen.reshape(n + 1, n + 1)[:, :n] + 0.1
    return np.log(seen / seen.sum(axis=1, keepdims=True))


def restore_words(words: list[str], model: np.ndarray) -> list[str]:
    """The likeliest reading of each disguised word."""
    n, total, width = len(LETTERS), len(words), max(map(len, words), default=0)
    best = np.full((total, n + 1), -np.inf)
    best[:, n] = 0
    back = np.full((width, total, n + 1), -1, np.int8)  # the state before; -1: no letter here
    options = np.full((total, width, 2), -1)
    drop = np.full((total, width), -np.inf)
    for i, word in enumerate(words):
        for j, c in enumerate(word):
            at = LETTERS.find(c)
            if at >= 0:
                options[i, j, 0] = at
                drop[i, j] = SILENT / 2 if j and word[j - 1] == c else -np.inf
            else:
                for k, like in enumerate(LOOKS_LIKE.get(c, "")):
                    options[i, j, k] = LETTERS.index(like)
                drop[i, j] = SILENT if c in LOOKS_LIKE else 0
    sizes = np.array([len(w) for w in words])
    for j in range(width):
        live = j < sizes
        new = np.where(live[:, None], best + drop[:, j, None], best)
        for k in range(2):
            rows = np.flatnonzero(live & (options[:, j, k] >= 0))
            to = options[rows, j, k]
            ways = best[rows] + model[:, to].T
            came = ways.argmax(axis=1)
            value = ways[np.arange(len(rows)), came]
            better = value > new[rows, to]
            new[rows[better], to[better]] = value[better]
            back[j, rows[better], to[better]] = came[better]
        best = new
    out, state = [[] for _ in words], best.argmax(axis=1)
    for j in range(width - 1, -1, -1):
        came = back[j, np.arange(total), state]
        for i in np.flatnonzero(came >= 0):
            out[i].append(LETTERS[state[i]])
        state = np.where(came >= 0, came, state)
    return ["".join(reversed(x)) for x in out]


@dataclass
class Readings:
    """What is known of words, kept between calls."""
    bare: dict[str, str] = field(default_factory=dict)
    spelled: dict[str, str] = field(default_factory=dict)  # read letter by letter instead
    others: dict[str, list[str]] = field(default_factory=dict)

    def keep(self, words: set[str]) -> None:
        for known in (self.bare, self.spelled, self.others):
            for word in known.keys() - words:
                del known[word]

    def read(self, words: list[str]) -> list[str]:
        out = [self.bare[w] for w in words]
        for i in reversed([i for i, w in enumerate(words) if w in self.spelled]):
            out[i:i + 1] = self.spelled[words[i]]
        return out + [x for w in words if w in self.others for x in self.others[w]]


def _split(text: str | None) -> list[str]:
    """Words of a text; single characters in a row make one."""
    words = PUNCTUATED.sub(" ", (text or "").lower()).split()
    single = [i for i, w in enumerate(words) if len(w) == 1]
    if any(b - a == 1 for a, b in pairwise(single)):
        return SPACED.sub(lambda m: m[0].replace(" ", "."), " ".join(words)).split()
    return words


def restored_words(texts: list[str | None], model: np.ndarray, known: Readings) -> list[list[str]]:
    """The restored words of each text in their order, those of spread-out runs letter by
    letter; then other readings, each after a blank."""
    split = [_split(text) for text in texts]
    words, odd = set().union(*split), []
    if len(known.bare) > KEPT_WORDS:
        known.keep(words)
    for word in words.difference(known.bare):
        bare, edged = word.strip(TRIM), word.strip(EDGES)
        known.bare[word] = bare
        for form in {bare, edged}:
            if (not form.isalpha() or REPEATED.search(form)) and DISGUISED.match(form):
                odd += [(word, form[at:at + PIECE + OVERLAP]) for at in range(0, max(1, len(form) - OVERLAP), PIECE)]
    odd.sort(key=lambda x: len(x[1]))
    for i in range(0, len(odd), 2000):
        part = odd[i:i + 2000]
        for (word, form), reading in zip(part, restore_words([x for _, x in part], model)):
            others = known.others.setdefault(word, [])
            others.extend((" ", reading))
            if any(not c.isalnum() and c not in LOOKS_LIKE for c in form):
                if len(word) <= PIECE:
                    known.spelled[word] = reading
                else:
                    others.extend((" ", *reading))
    return [known.read(words) for words in split]


def joined_words(parts: list[str], seen: dict[str, float], longest: int) -> list[str]:
    """Words that ``parts`` likeliest make up across spaces; a space inside a word weighs
    as much as a dropped character."""
    best, back = [0.0], [0]
    for end in range(1, len(parts) + 1):
        word = parts[end - 1]
        top, came = best[-1] + seen.get(word, UNKNOWN + LETTER * len(word)), end - 1
        for start in range(end - 2, -1, -1):
            word = parts[start] + word
            if len(word) > longest:
                break
            value = best[start] + seen.get(word, -math.inf) + SILENT * (end - start - 1)
            if value > top:
                top, came = value, start
        best.append(top)
        back.append(came)
    out, end = [], len(parts)
    while end:
        if end - back[end] > 1:
            out.append("".join(parts[back[end]:end]))
        end = back[end]
    return out


def _marks(word: str) -> list[str]:
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    letters: np.ndarray
    marks: dict[str, float]
    rest: float
    seen: dict[str, float]  # log share of each word of the corpus

    def __post_init__(self):
        self.longest = max(map(len, self.seen), default=0)
        self.marked = {m: tuple(w for w in self.seen if m in _marks(w)) for m in self.marks}

    def hidden_words(self, words: list[str]) -> set[str]:
        """Known words with a mark that are spread over several of ``words``."""
        text, out, starts = "".join(words), set(), None
        for mark, marked in self.marked.items():
            bare, at = mark.rstrip(), -1
            while (at := text.find(bare, at + 1)) >= 0:
                if text.startswith(marked, at):
                    starts = starts or list(accumulate(map(len, words), initial=0))
                    i = bisect_right(starts, at) - 1
                    if starts[i] == at and not words[i].startswith(marked):
                        near = words[max(0, i - OVERLAP):i + OVERLAP]
                        out.update(w for w in joined_words(near, self.seen, self.longest) if w in marked)
        return out

    def score(self, words: list[str], cache: dict[str, float]) -> float:
        clean = 1 - self.rest
        found = self.hidden_words(words).union(words)
        for word in found.difference(cache):
            cache[word] = max(self.marks.get(m, 0.0) for m in _marks(word))
        for word in found:
            clean *= 1 - cache[word]
        return 1 - clean


def choose_marks(held: DataFrame, docs: int, toxic: int, tried: int) -> tuple[dict[str, float], float]:
    """Marks with the chance that a text holding one is toxic, and the chance without.

    ``held`` has the candidate ``marks`` of each document that has any, beside ``doc_id`` and
    ``toxic``; ``docs`` and ``toxic`` count all documents. The next mark is the one with the
    largest log-likelihood gain over the documents left, as long as chance alone would not
    give as much among the ``tried`` marks. Each choice is one aggregate over those documents."""
    known, chosen, bar = docs, {}, math.log(tried + 1) + 3
    k, n, p = F.col("k"), F.col("n"), F.greatest(F.least(F.col("k") / F.col("n"), F.lit(1 - 1e-9)), F.lit(1e-9))
    while toxic:
        base = min(max(toxic / docs, 1e-6), 1 - 1e-6)
        left = held.where(~F.arrays_overlap("marks", F.lit(list(chosen)))) if chosen else held
        counts = left.select("doc_id", "toxic", F.explode("marks").alias("mark")).groupBy("mark").agg(
            F.count("*").alias("n"), F.sum("toxic").alias("k"), F.sum(F.pmod(F.xxhash64("doc_id"), F.lit(2**31))).alias("where")
        )
        # Marks of the same documents explain as much.
        same = counts.groupBy("n", "k", "where").agg(F.collect_list("mark").alias("marks"))
        gain = F.when(p > 0.5, k * F.log(p / base) + (n - k) * F.log((1 - p) / (1 - base))).otherwise(0.0)
        best = same.select("n", "k", "marks", gain.alias("gain")).orderBy(F.desc("gain"), F.array_min("marks")).first()
        if best is None or best.gain < bar:
            break
        chosen.update(dict.fromkeys(best.marks, (best.k + 0.5) / (best.n + 1)))
        docs, toxic = docs - best.n, toxic - best.k
    return chosen, (toxic + 0.01) / (docs + 1) if known else 0.0


def maybe_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without nearly all rows that have no label; rows with one all stay.

    A bitmap of hashed ids, at most 8 MB, is compared with the rows where they are."""
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(2**26))
    bucket, place = F.bitmap_bucket_number(slot).alias("_bucket"), F.bitmap_bit_position(slot)
    held = labels.groupBy(bucket).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = docs.select("*", bucket, place.alias("_place")).join(F.broadcast(held), "_bucket")
    return near.where(F.getbit(byte, F.pmod("_place", F.lit(8)).cast("int")) == 1).select(docs.columns)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every labelled document; the character model reads all others too.

    Marks are counted and chosen where the texts are. The driver gets the candidates, those
    found in at least three toxic documents and mostly in such, and the corpus's words down
    to a fixed share of all, so that their number does not grow with the corpus."""
    letters = character_model(docs)
    known_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Readings()
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                words = [[w for w in set(found) if w.strip()] for found in restored_words(part["text"].tolist(), letters, known)]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "toxic": part["toxic"].array, "words": words})

    shared_dir(docs.sparkSession)
    # Labels grow with the corpus, so they are shuffled and never broadcast.
    texts = maybe_labelled(docs.select("doc_id", "text"), known_labels).join(known_labels.hint("merge"), "doc_id")
    rows = texts.mapInPandas(run, "doc_id long, toxic int, words array<string>").checkpoint()
    forms = ", ".join(f"if(length(w) >= {n}, left(w, {n}), null)" for n in BEGINNINGS)
    every = F.expr(f"flatten(transform(words, w -> array(concat(w, ' '), {forms})))")
    marks = F.array_compact(F.array_distinct(every))
    counts = rows.select("toxic", F.explode(marks).alias("mark")).groupBy("mark").agg(F.count("*").alias("n"), F.sum("toxic").alias("k")).checkpoint()
    telling = [r.mark for r in counts.where("k > 2 and 2 * k > n").select("mark").collect()]
    total, toxic, n_words = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    held = rows.select("doc_id", "toxic", F.array_distinct(F.filter(every, lambda m: m.isin(telling))).alias("marks"))
    chosen, rest = choose_marks(held.where("size(marks) > 0").checkpoint(), total, toxic, counts.count())

    words = rows.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    seen = words.where(F.col("n") > max(1.0, n_words * math.exp(RAREST))).toPandas()
    return ToxicityModel(letters, chosen, rest, dict(zip(seen["word"], (np.log(seen["n"].to_numpy(float)) - math.log(max(1, n_words))).tolist())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1."""
    docs = docs.drop("toxicity")

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Readings()
        cache: dict[str, float] = {}
        for texts in batches:
            if len(cache) > KEPT_WORDS:
                cache.clear()
            out = []
            for i in range(0, len(texts), 500):
                out += [model.score(w, cache) for w in restored_words(texts.iloc[i:i + 500].tolist(), model.letters, known)]
            yield pd.Series(out, dtype=float)

    return docs.withColumn("toxicity", score("text"))


def _held_out(doc_id):
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out for evaluation."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read_table(spark, root, "labels").where(~_held_out("doc_id")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
