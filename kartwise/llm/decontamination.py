"""Finding test items in training texts, edited copies included.

Short word n-grams of the test items are seeds. A bitmap of fixed size tells texts without any seed from
the rest while they are scanned. Rare seeds join passages to test items; phrases that many items have do so only where a
passage has no rarer seed nearby. Smith-Waterman alignment of the words scores each pair, equal passages once, so
inserted, dropped and changed words cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers, new_run_dir
from kartwise.llm.near_duplicates import text_digest
from kartwise.llm.words import MARKS_TOO, batch_words, grams

SEED_WORDS = 3
# Bits of the scan's bitmap: 4 MB whatever the number of items; more items only let more through.
FILTER_BITS = 1 << 25
LEAST_SIMILARITY = 0.5
# Words of an item that a text must have in order; shorter items must be there whole.
LEAST_WORDS = 8
# Seeds of so few items are always looked up; of others only the rarest of so many in a row.
FEW_ITEMS, STRETCH = 10, 6
_ONE = 1 << 20


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: score as a share of a full match, the words that match, and the passage's word where it ends.

    A match counts 2; a changed, dropped or inserted word costs 1. Of alignments with equal scores, more matches win.
    """
    if not len(passage) or not len(item):
        return 0.0, 0, 0
    slope = np.arange(1, len(passage) + 1) * _ONE
    above, best, end = np.zeros(len(passage), np.int64), 0, 0
    for word in item:  # scores are counted in units of _ONE, matches in units of 1
        diagonal = np.concatenate([[0], above[:-1]]) + np.where(passage == word, 2 * _ONE + 1, -_ONE)
        here = np.maximum(np.maximum(diagonal, above - _ONE), 0)
        above = np.maximum.accumulate(here + slope) - slope  # gaps along the passage
        if (top := int(above.max())) > best:
            best, end = top, int(above.argmax())
    return best // _ONE / (2 * len(item)), best % _ONE, end


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, first = batch["item_id"], 0
        for w in batch_words(batch["text"], lower=True, between=MARKS_TOO):
            each = [w.hashes[a:b] for a, b in zip(w.bounds, w.bounds[1:])]
            columns = [keys[first : first + len(w)], pa.array([x.tobytes() for x in each], pa.binary()), pa.array([grams(x, SEED_WORDS).view(np.int64) for x in each], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "item", "seeds"])
            first += len(w)


def _passages(bitmap: bytes, around: int):
    """Scan (key, text) for seeds; emit passages with ``around`` words on both sides of their hits."""
    bits = np.frombuffer(bitmap, np.uint8)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in batch_words(batch["text"], lower=True, between=MARKS_TOO):
                g = grams(w.hashes, SEED_WORDS)
                place = g % np.uint64(FILTER_BITS)
                hits = np.flatnonzero(bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                row = np.searchsorted(w.bounds, hits, "right") - 1
                inside = hits + SEED_WORDS <= w.bounds[row + 1]
                hits, row = hits[inside], row[inside]
                if not len(hits):
                    continue
                new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(hits, prepend=0) > 2 * around))
                keys, starts, words, seeds = [], [], [], []
                for a, b in zip(new, [*new[1:], len(hits)]):
                    first = max(hits[a] - around, w.bounds[row[a]])
                    last = min(hits[b - 1] + SEED_WORDS + around, w.bounds[row[a] + 1])
                    keys.append(w.first + row[a])
                    starts.append(first - w.bounds[row[a]])
                    words.append(w.hashes[first:last].tobytes())
                    seeds.append(g[hits[a:b]].view(np.int64))
                columns = [batch["key"].take(pa.array(keys)), pa.array(starts, pa.int64()), pa.array(words, pa.binary()), pa.array(seeds, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "start", "words", "seeds"])

    return scan


def _aligned(least: float):
    """Align pairs of words and item; those with too few words in common for ``least`` are left out unaligned."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (p, i) in enumerate(zip(batch["words"], batch["item"])):
                passage, item = np.frombuffer(p.as_buffer(), np.uint64), np.frombuffer(i.as_buffer(), np.uint64)
                words = min(LEAST_WORDS, len(item))
                if np.isin(item, passage).sum() < max(least * len(item), words):
                    continue
                similarity, matches, end = align(passage, item)
                if similarity >= least and matches >= words:
                    rows.append(row)
                    found.append((similarity, end))
            there = pa.array(rows, pa.int64())
            columns = [batch["passage"].take(there), batch["item_id"].take(there), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["passage", "item_id", "similarity", "end"])

    return aligned


def candidate_pairs(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """(passage, item_id) to be aligned, from ``passages`` (passage, seeds in order) and ``seeds`` (item_id, seed, needed).

    A passage is looked up by all its seeds of few items, and in each run of ``STRETCH`` seeds by that which makes the fewest pairs. A
    passage with fewer seeds than ``needed`` can't hold the item: one common phrase alone joins nothing.
    """
    places = passages.select("passage", F.size("seeds").alias("held"), F.posexplode("seeds").alias("at", "seed"))
    held_by = places.groupBy("seed").agg(F.count("*").alias("texts")).join(seeds.groupBy("seed").agg(F.count("*").alias("items")), "seed")
    costs = places.join(held_by.select("seed", "items", (F.col("texts") * F.col("items")).alias("pairs")), "seed")
    run = Window.partitionBy("passage").orderBy("at").rowsBetween(Window.currentRow, STRETCH - 1)
    last = F.greatest(F.col("held") - STRETCH, F.lit(0))  # later runs are parts of this one
    rarest = F.when(F.col("at") <= last, F.min(F.struct("pairs", "seed")).over(run)["seed"])
    own = F.when(F.col("items") <= FEW_ITEMS, F.col("seed"))
    looked_up = costs.select("passage", "held", F.array_compact(F.array(rarest, own)).alias("chosen")).select("passage", "held", F.explode("chosen").alias("seed")).distinct()
    return looked_up.join(seeds, (looked_up.seed == seeds.seed) & (F.col("held") >= F.col("needed"))).select("passage", "item_id").distinct()


def find_leaks(texts: DataFrame, items: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(key, item_id, similarity, end_word): test items found in texts, the best place for each pair.

    ``texts`` has key and text, ``items`` has item_id and text. Words are runs of letters and digits, in any case. Null and
    empty texts hold nothing; items of fewer words than a seed have no seeds and are never found. Repeated rows give
    one result for each key and item. A copy counts if it has eight of the item's words in order, or all of a shorter item's, and is at
    least half the item by score. It is missed if less than two runs of three words are left of it.
    """
    spark = texts.sparkSession
    ensure_on_workers(spark)
    path, key = new_run_dir(spark, "test-item-leaks"), texts.schema["key"].dataType.simpleString()
    item_id = items.schema["item_id"].dataType.simpleString()
    items.select("item_id", "text").mapInArrow(_words_of, f"item_id {item_id}, item binary, seeds array<bigint>").write.parquet(f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    seeds = items.select("item_id", F.least(F.size("seeds"), F.lit(2)).alias("needed"), F.explode(F.array_distinct("seeds")).alias("seed"))

    # unsigned remainder of the seed, as the scan takes it
    place = F.col("seed").bitwiseAND(FILTER_BITS - 1)
    filled = seeds.groupBy(F.shiftright(place, 15).alias("part")).agg(F.bitmap_construct_agg(place.bitwiseAND((1 << 15) - 1)).alias("bits")).collect()
    bitmap = bytearray(FILTER_BITS // 8)
    for r in filled:
        bitmap[r.part << 12 : (r.part + 1) << 12] = r.bits
    around = items.agg(F.max(F.octet_length("item") / 8)).first()[0] or 0

    found = texts.select("key", "text").mapInArrow(_passages(bytes(bitmap), int(around * 1.25) + SEED_WORDS), f"key {key}, start bigint, words binary, seeds array<bigint>")
    found.withColumn("passage", F.substring(F.unhex(F.sha2("words", 256)), 1, 16)).write.parquet(f"{path}/passages")
    passages = spark.read.parquet(f"{path}/passages")
    passages.select("passage", "words", "seeds").dropDuplicates(["passage"]).write.parquet(f"{path}/different")
    different = spark.read.parquet(f"{path}/different")
    pairs = candidate_pairs(different.select("passage", "seeds"), seeds)
    pairs = pairs.join(different.select("passage", "words"), "passage")
    pairs = pairs.join(items.select(F.col("item_id").alias("i"), "item").distinct(), F.col("item_id").eqNullSafe(F.col("i")))
    scored = pairs.select("passage", "words", "item_id", "item").mapInArrow(_aligned(least), f"passage binary, item_id {item_id}, similarity double, end bigint")
    placed = scored.join(passages.select("passage", "key", "start"), "passage").withColumn("end_word", F.col("start") + F.col("end") + 1)
    best = placed.groupBy("key", "item_id").agg(F.max(F.struct("similarity", "end_word")).alias("best"))
    return best.select("key", "item_id", "best.similarity", "best.end_word")


def leaked_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which ``documents`` hold which ``benchmark`` items, and how closely."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select(F.col("doc_id").alias("key"), "text")
    found = find_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.withColumnRenamed("key", "doc_id")


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a test item or an edited copy of one."""
    leaks = find_leaks(docs.select(text_digest("text").alias("key"), "text"), items).select("key").distinct()
    rows = docs.select(text_digest("text").alias("key"), F.struct("*").alias("doc"))
    return rows.join(leaks, "key", "left_anti").select("doc.*")
