"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A change batch is a set of signed document counts: +1 for an inserted text, -1 for a
deleted one, both for a revised one. Each batch is summed per group, written once,
and made valid by one commit row; readers take one attempt per batch, so a repeated
or retried commit changes nothing and a stopped one is invisible.

Null source or language is a group of its own; a null text has no tokens but counts
as a document; an empty batch commits no totals.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

from keeltrail.llm.byte_bpe import PATTERN, read_ranks
from keeltrail.session import fresh_dir, read_table

GROUP = ["source", "lang", "tokenizer"]
KEPT_PIECES = 500_000


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` and ``tokens`` of every document."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = tiktoken.Encoding("ledger", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

        class Sizes(dict):
            def __missing__(self, piece: str) -> int:
                self[piece] = n = len(coder.encode_ordinary(piece))
                return n

        sizes, split = Sizes(), regex.compile(PATTERN)
        for texts in batches:
            out = []
            for text in texts:
                if len(sizes) > KEPT_PIECES:
                    sizes.clear()
                out.append(sum(map(sizes.__getitem__, split.findall(text or ""))))
            yield pd.Series(out, dtype="int64")

    return docs.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), count("text").alias("tokens"))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Counted documents that leave (``before``) and enter (``after``), as signed rows."""
    sides = [d.withColumn("sign", F.lit(s)) for d, s in ((before, -1), (after, 1)) if d is not None]
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])


class TokenLedger:
    """Totals in a shared folder: ``deltas/<attempt>`` and the ``commits`` table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], "batch string, attempt string").write.mode("append").parquet(f"{path}/commits")

    def _commits(self) -> DataFrame:
        commits = self.spark.read.schema("batch string, attempt string").parquet(f"{self.path}/commits")
        return commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Apply ``changes`` under the name ``batch``; False if it was applied before."""
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        sums.write.parquet(f"{self.path}/deltas/attempt={attempt}")
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per group over all committed batches."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long, attempt string"
        if self._commits().isEmpty():
            return self.spark.createDataFrame([], schema).drop("attempt")
        valid = self.spark.read.schema(schema).parquet(f"{self.path}/deltas").join(self._commits().select("attempt"), "attempt")
        sums = valid.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")


def token_totals(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Totals after the whole document table is committed as one batch of inserts."""
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ledger = TokenLedger(spark, fresh_dir(spark, "token-ledger"))
    ledger.commit("documents", signed_changes(None, count_tokens(read_table(spark, root, "documents"), ranks, "byte_bpe_50k")))
    return ledger.totals()
