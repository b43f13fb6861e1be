"""Byte-level BPE encoding and decoding as set-based SQL inside each task.

Every text is split by the pattern; the distinct pieces of a slice of texts become
rows of a DuckDB table, each with its list of tokens. A recursive query joins neighbouring tokens
with the merge table and contracts each piece's lowest-ranked pair, leftmost first,
until no pair merges. Decoding joins ids with the vocabulary and aggregates the
bytes in order. Slices are bounded by characters, so memory is bounded too; a slice
holds at least one whole text.

A null or empty text has no tokens and decodes to no bytes; other columns pass through.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from keeltrail.session import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_CHARS = 2_000_000
KEPT_PIECES = 200_000
LONG_PIECE = 100

MERGES = """
create table merges as
select l.t * 65536 + r.t as pair, v.t as merged
from (select t, b, unnest(range(2, length(b), 2)) as cut from vocab) v
join vocab l on l.b = v.b[1:v.cut] join vocab r on r.b = v.b[v.cut + 1:]
"""

CONTRACT = """
with recursive step(round, piece, ids) as (
  select 0, piece, ids from bytes
  union all
  select round + 1, piece, ids[:head - 1] || [merged] || ids[head + 2:]
  from step join (
    select piece, min(rank) >> 32 as merged, min(rank) & 4294967295 as head
    from (
      select piece, (merged << 32) + pos as rank
      from (select piece, unnest(ids[:-2]) * 65536 + unnest(ids[2:]) as pair, unnest(range(1, len(ids))) as pos from step)
      join merges using (pair)
    ) group by piece
  ) best using (piece)
)
select piece, arg_max(ids, round) as ids from step group by piece order by piece
"""

#: The same for long pieces: all places of the lowest-ranked pair contract in one round.
CONTRACT_LONG = """
with recursive step(round, piece, pos, t) as (
  select 0, piece, unnest(range(len(ids))), unnest(ids) from bytes
  union all
  select round + 1, piece, pos, case when head then merged else t end
  from (
    select *, lag(head, 1, false) over (partition by piece order by pos) as tail
    from (
      select *, coalesce(merged = low, false)
        and (nth - coalesce(max(case when merged = low then null else nth end) over (partition by piece order by pos), 0)) % 2 = 1 as head
      from (
        select *, min(merged) over (partition by piece) as low
        from (select *, lead(t) over w as after, row_number() over w as nth from step window w as (partition by piece order by pos)) s
        left join merges on pair = t * 65536 + after
      ) where low is not null
    )
  ) where not tail
)
select piece, list(t order by pos) as ids from (select *, max(round) over (partition by piece) as final from step)
where round = final group by piece order by piece
"""

DECODE = """
select text, array_to_string(list(b order by pos), '') as bytes from ids join vocab using (t) group by text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


def _connect(ranks: dict[bytes, int]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect(config={"threads": 1, "memory_limit": "350MB", "temp_directory": ""})
    con.register("given", pa.table({"t": pa.array(ranks.values(), pa.int64()), "b": [k.hex() for k in ranks]}))
    con.execute("create table vocab as select * from given")
    return con


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > SLICE_CHARS:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


class _Encoder:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.split = ranks, regex.compile(PATTERN)
        self.known: dict[str, bytes] = {}  # ids of a piece, four bytes each
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.con = _connect(ranks)
        self.con.execute(MERGES)

    def learn(self, pieces: set[str]) -> None:
        """Ids of pieces that are not known yet."""
        short, long = [], []
        for piece in pieces:
            raw = piece.encode()
            if (t := self.ranks.get(raw)) is not None:
                self.known[piece] = t.to_bytes(4, sys.byteorder)
            else:
                (short if len(raw) <= LONG_PIECE else long).append((piece, raw))
        for query, some in ((CONTRACT, short), (CONTRACT_LONG, long)):
            if some:
                self._contract(query, some)

    def _contract(self, query: str, rest: list[tuple[str, bytes]]) -> None:
        raw = np.frombuffer(b"".join(r for _, r in rest), np.uint8)
        ends = np.cumsum([0, *(len(r) for _, r in rest)])
        self.con.register("given", pa.table({"piece": np.arange(len(rest)), "ids": pa.LargeListArray.from_arrays(ends, self.bytes[raw])}))
        self.con.execute("create or replace temp table bytes as select * from given")
        found = self.con.sql(query).to_arrow_table()["ids"].combine_chunks()
        ids = found.flatten().to_numpy().astype(np.int32).tobytes()
        ends = (4 * np.cumsum([0, *found.value_lengths().to_pylist()])).tolist()
        self.known.update((piece, ids[a:b]) for (piece, _), a, b in zip(rest, ends, ends[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes each."""
        split = [self.split.findall(text) for text in texts]
        pieces = set().union(*split)
        if len(self.known) > KEPT_PIECES:
            self.known = {p: self.known[p] for p in pieces & self.known.keys()}
        self.learn(pieces.difference(self.known))
        return [b"".join(map(self.known.__getitem__, found)) for found in split]


def _with(schema: T.StructType, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*schema, T.StructField(name, kind)])


def _beside(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(ranks)
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            for a, b in _slices([len(text) for text in texts]):
                ids = encoder.encode(texts[a:b])
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
                yield _beside(batch.slice(a, b - a), "token_ids", pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)))
        encoder.con.close()  # Python workers live on and would keep the memory

    docs = docs.drop("token_ids")
    return docs.mapInArrow(run, _with(docs.schema, "token_ids", T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``token_ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = _connect(ranks)
        for batch in batches:
            sizes = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for a, b in _slices(sizes.tolist()):
                part = batch.slice(a, b - a)
                ids = part["token_ids"].flatten()
                con.register("ids", pa.table({"text": np.repeat(np.arange(b - a), sizes[a:b]), "pos": np.arange(len(ids)), "t": ids}))
                found = dict(con.execute(DECODE).fetchall())
                yield _beside(part, "decoded", pa.array([bytes.fromhex(found.get(i, "")) for i in range(b - a)], pa.binary()))
        con.close()

    docs = docs.drop("decoded")
    return docs.mapInArrow(run, _with(docs.schema, "decoded", T.BinaryType()))


def document_tokens(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, with digests of ids and bytes."""
    return token_digests(read_table(spark, root, "documents"), ranks_path)


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, token count, and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coded = encode(docs.select("doc_id", "text"), ranks).drop("text")
    return decode(coded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
