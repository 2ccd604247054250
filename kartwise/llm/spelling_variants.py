"""Grouping words with their misspellings, by a bit-sliced position index.

Words are runs of Latin letters. Two words are near if one inserted, deleted or replaced letter makes them equal.
The index has a bit set for each position and letter: the words with that letter there. A look-up goes through its letters
once and keeps four sets in step: the words that agree so far, and those that agree but for one replaced, one more or one
missing letter, which read the index at the same, the next and the last position. Each step settles all words of a
set at once.

One error leaves the first or the second half of a word as it was, so words meet in buckets by either half, and no index
holds the whole vocabulary. A bucket of many words is dealt in blocks, each of which meets every other.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers, new_run_dir
from kartwise.sinks.files import materialize

LEAST_LETTERS, LEAST_COUNT = 6, 5
# A word's form is so many times more frequent than the word.
LEAD = 5
# Words indexed together at most.
BLOCK = 8192
# Characters searched for words at once, and different words counted before a task passes them on.
PIECE, COUNTED = 1 << 20, 1 << 18
RUN = re.compile("[a-zÀ-ÿ]+")


def lower_ascii(text: str) -> str:
    """``text`` with A-Z in lower case and everything else as it is."""
    return text.encode().lower().decode()


def runs(text: str) -> Iterator[list[str]]:
    """The runs of letters in a text, a piece of it at a time; no piece ends within a run."""
    start = 0
    while start < len(text):
        end = min(start + PIECE, len(text))
        while more := RUN.match(lower_ascii(text[end : end + 64])):
            end += more.end()
        yield RUN.findall(lower_ascii(text[start:end]))
        start = end


def count_words(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for the words of the column ``text`` with enough letters and occurrences. Null texts have none."""
    ensure_on_workers(texts.sparkSession)

    def passed_on(counts: Counter) -> pa.RecordBatch:
        long = [w for w in counts if len(w) >= least_letters]
        return pa.RecordBatch.from_arrays([pa.array(long, pa.string()), pa.array([counts[w] for w in long], pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for found in runs(text.as_py() or ""):
                    counts.update(found)
                    if len(counts) > COUNTED:
                        yield passed_on(counts)
                        counts.clear()
        yield passed_on(counts)

    return texts.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class PositionIndex:
    """Words by (position, letter). A set of words is a number whose bit k stands for word k."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        self.slices: dict[tuple[int, str], int] = {}
        self.lengths: dict[int, int] = {}
        for k, word in enumerate(words):
            self.lengths[len(word)] = self.lengths.get(len(word), 0) | 1 << k
            for at in enumerate(word):
                self.slices[at] = self.slices.get(at, 0) | 1 << k

    def one_error(self, word: str, start: int) -> tuple[int, int]:
        """The words with exactly one error against ``word``, and those that have its first ``start`` letters."""
        same, replaced, longer, shorter, begun = self.all, 0, 0, 0, self.all
        at = self.slices.get
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            longer = (longer | same) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            if i + 1 == start:
                begun = same
        size = self.lengths.get
        near = replaced & size(len(word), 0) | (longer | same) & size(len(word) + 1, 0) | shorter & size(len(word) - 1, 0)
        return near, begun


def _near_in_cell(at_end: bool, size: int, rows: list[tuple[str, int, bool, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """For each asked word with near words among the indexed ones: their number, and the most frequent with its count.

    ``size`` is the length of the shorter word of a pair, or of both. Pairs that share their first halves are left to the
    bucket of that half.
    """
    indexed = sorted((-n, word) for word, n, is_indexed, _ in rows if is_indexed)
    index = PositionIndex([word for _, word in indexed])
    shorter = index.lengths.get(size, 0)
    for word, _, _, asked in rows:
        if asked:
            near, begun = index.one_error(word, size // 2)
            if len(word) > size:  # pairs of two longer words belong to another size
                near &= shorter
            if at_end:
                near &= ~begun
            if near:
                n, best = indexed[(near & -near).bit_length() - 1]
                yield word, near.bit_count(), -n, best


def near_words(vocabulary: DataFrame, block: int = BLOCK) -> DataFrame:
    """(word, n_near, near_n, near) for the words of ``vocabulary`` (word, n) that have near words: how many, and the
    most frequent of them (of equals the first by code points)."""
    half = F.expr("size div 2")
    placed = vocabulary.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")).where("size > 0")
    placed = placed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end"))
    part = F.when(F.col("at_end"), F.right("word", F.col("size") - half)).otherwise(F.left("word", half))
    placed = placed.withColumn("part", part)
    bucket = ["size", "at_end", "part"]
    shared = placed.groupBy(*bucket).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("words")).where("words > 1")

    # Block i of a bucket is indexed in the cells (i, any) and asked in the cells (any, i).
    own, other = F.pmod(F.hash("word"), F.col("blocks")), F.col("other")
    cell = lambda i, j, indexed, asked: F.struct(i.alias("i"), j.alias("j"), F.lit(indexed).alias("indexed"), F.lit(asked).alias("asked"))
    cells = F.when(own == other, F.array(cell(own, own, True, True))).otherwise(F.array(cell(own, other, True, False), cell(other, own, False, True)))
    dealt = placed.join(shared, bucket).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select(*bucket, "word", "n", F.explode(cells).alias("cell")).select(*bucket, "cell.i", "cell.j", "word", "n", "cell.indexed", "cell.asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple] = []
        for (size, at_end, *_), group in groupby(rows, key=lambda r: r[:5]):
            found += _near_in_cell(at_end, size, [r[5:] for r in group])
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, f)) for f in found], schema)

    names = ["word", "n_near", "near_n", "near"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.string()])))
    keys = [*bucket, "i", "j"]
    found = dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "word string, n_near bigint, near_n bigint, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", (-F.col("best.rank")).alias("near_n"), "best.near")


def follow(links: DataFrame, path: str) -> DataFrame:
    """(word, root) from the ``links`` (word, root) of a forest: where a word gets by going on to the end.

    Each round doubles the steps that a word has gone. Rounds are written below ``path``.
    """
    spark = links.sparkSession
    turn, gone = 0, materialize(spark, links.select("word", "root", F.lit(True).alias("moved")), f"{path}/0")
    while gone.where("moved").head(1):
        turn += 1
        on = gone.select(F.col("word").alias("stop"), F.col("root").alias("next"))
        step = gone.join(on, F.col("root") == F.col("stop"), "left")
        gone = materialize(spark, step.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{path}/{turn}")
    return gone.select("word", "root")


def variant_forms(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, block: int = BLOCK) -> DataFrame:
    """Each word of the column ``text`` with the more frequent word that it probably misspells.

    ``form`` is the most frequent near word, if it is ``LEAD`` times as frequent as the word; ``root`` is the end of the chain of forms,
    or the word itself. Repeated texts count each time, null and empty ones not at all; no texts give no rows. Long texts are read in pieces.
    """
    spark = texts.sparkSession
    path = new_run_dir(spark, "spelling-variants")
    words = materialize(spark, count_words(texts, least_letters, least_count), f"{path}/words")
    near = words.join(near_words(words, block), "word", "left")
    formed = F.col("near_n") >= LEAD * F.col("n")
    near = near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n"),
    )
    near = materialize(spark, near, f"{path}/near")
    roots = follow(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{path}/roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
