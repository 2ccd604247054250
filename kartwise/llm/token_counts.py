"""Counting a tokenizer's tokens without tokenizing every word.

Once per process, every string of the vocabulary is encoded alone; those that come back as one
token are proven. A pre-token equal to a proven string counts as one token at once; only the rest
go through the merges. Since a pre-token never continues past a space, the count of a run of
characters between single spaces doesn't depend on its neighbours and is remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers

# Runs remembered by a worker before it starts anew: a bound on its memory, not on the texts.
REMEMBERED = 400_000
# The longest run worth remembering, in characters.
LONGEST = 64

_BETWEEN = re.compile(r"(?<=\S) (?=\S)")
_PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# From here on, character classes differ between Unicode versions; the library judges such runs.
_NEWER = re.compile("[\U00010000-\U0010ffff]")


class TokenCounter:
    """Counts tokens as the tokenizer's own library does, without added begin or end tokens."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.pre_tokens = regex.compile(_PRE_TOKENS).findall
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        strings = [s for s in (self.tokenizer.decode([i]) for i in vocabulary.values()) if s and "�" not in s]
        encoded = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        self.proven = {s for s, e in zip(strings, encoded) if len(e.ids) == 1}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, int] = {}

    def merged(self, run: str) -> int:
        """Tokens of a run, by proven pre-tokens first and merges for the rest."""
        if _NEWER.search(run):
            return len(self.tokenizer.encode(run, add_special_tokens=False).ids)
        rest = [t for t in self.pre_tokens(run)]
        left = [t for t in rest if t not in self.proven]
        return len(rest) - len(left) + sum(len(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in left)

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens in it."""
        if not text:
            return 0
        first, *runs = _BETWEEN.split(text)
        known, total = self.known, self.merged(first)
        for run in runs:
            n = known.get(run)
            if n is None:
                n = self.merged(" " + run)
                if len(run) <= LONGEST:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[run] = n
            total += n
        return total

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special is None:
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition)


def token_count(text: str | Column, definition: str) -> Column:
    """The number of tokens of a text column; null counts as empty.

    ``definition`` is the content of a byte-level BPE ``tokenizer.json``, which travels with the tasks.
    """

    @F.pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        counter = _counter(definition)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(text)


def count_documents(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens and whether the text has over ``limit`` tokens.

    Null texts count as empty; repeated rows stay; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), token_count(text, definition).alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every whole text of ``documents``, by the byte-level BPE with 50k entries."""
    ensure_on_workers(spark)
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    return count_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), definition)
