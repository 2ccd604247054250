"""Removing word sequences that an earlier document has too, by super-k-mers.

A window is a run of 50 words. Its minimiser is the run of ten words within it whose hash is least, so equal windows have
equal minimisers. Successive windows mostly share theirs: together they are a super-k-mer, a run of words that is packed
into one string and dealt to the minimiser's bucket. There the windows are sorted, which brings equal ones together.

Only strings whose minimiser occurs in several documents travel, and equal strings travel once, for the first document that has them. In
buckets of very many different strings each window is dealt by its own digest instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers, new_run_dir
from kartwise.llm.near_duplicates import text_digest
from kartwise.llm.words import batch_words, grams, mix, powers
from kartwise.sinks.files import materialize

WINDOW, MINIMISER = 50, 10
# Different strings that are sorted together at most.
CROWD = 20_000
# Longer texts are cut into pieces of about this many bytes, which overlap so that no window is lost.
PIECE = 1 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASES = (0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)


def pieces(text: bytes, overlap: int, size: int = PIECE) -> Iterator[tuple[int, bytes]]:
    """The text in pieces of whole words, each with the number of its first word; ``overlap`` words are in two pieces."""
    start = word = 0
    while start + size < len(text):
        begins = [m.start() for m in _WORD.finditer(text, start, start + size)]
        new = len(begins) - 1 - overlap  # the last word may go on
        if new <= 0:
            size *= 2
            continue
        yield word, text[start : begins[-1]]
        start, word = begins[new], word + new
    yield word, text[start:]


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, where its least is; of equals the first."""
    least = np.lexsort((np.arange(len(hashes)), hashes)).argsort().astype(np.int64)  # ranks without ties
    place = np.empty(len(hashes), np.int64)
    place[least] = np.arange(len(hashes))
    span = 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    return place[least]


def super_kmers(words: np.ndarray, bounds: np.ndarray, window: int = WINDOW, minimiser: int = MINIMISER) -> tuple[np.ndarray, ...]:
    """Super-k-mers of texts whose word hashes lie end to end: text, first word, number of windows, minimiser, digest.

    ``bounds`` has the texts' first words and the end. A digest is two hashes of all the words.
    """
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros((0, 2), np.int64)
    short = grams(words, minimiser)
    at = least_places(short, window - minimiser + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(at)]
    inside = np.arange(len(at)) + window <= bounds[text + 1]
    new = inside.copy()
    new[1:] &= (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new)
    count = np.add.reduceat(inside, start) if len(start) else start
    end = start + count + window - 1
    digests = []
    for base in _BASES:
        up, down = powers(base, len(words)), powers(pow(base, -1, 1 << 64), len(words))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words ^ np.uint64(base)) * up)])
        digests.append(mix((sums[end] - sums[start]) * down[start]))
    return text[start], start - bounds[text[start]], count, short[at[start]].view(np.int64), np.stack(digests, 1).view(np.int64)


_SPANS = "key binary, id bigint, start int, count int, bucket bigint, one bigint, two bigint"


def _find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (key, id, text) to their super-k-mers without the words."""
    for batch in batches:
        rows, firsts, texts = [], [], []
        for row, text in enumerate(batch["text"]):
            for first, piece in pieces(text.as_py().encode(), WINDOW - 1):
                rows.append(row)
                firsts.append(first)
                texts.append(piece)
        rows, firsts = np.array(rows, np.int64), np.array(firsts, np.int64)
        for w in batch_words(pa.array(texts, pa.binary()).cast(pa.string())):
            text, start, count, bucket, digest = super_kmers(w.hashes, w.bounds)
            row = pa.array(rows[w.first + text])
            numbers = [(start + firsts[w.first + text]).astype(np.int32), count.astype(np.int32), bucket, digest[:, 0], digest[:, 1]]
            columns = [batch["key"].take(row), batch["id"].take(row), *(pa.array(np.ascontiguousarray(n)) for n in numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "id", "start", "count", "bucket", "one", "two"])


_PACKED = "bucket bigint, one bigint, two bigint, first bigint, crowded boolean, words binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (text, spans) to the spans' words, joined by one space."""
    names = ["bucket", "one", "two", "first", "crowded"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    for batch in batches:
        for text, spans in zip(batch["text"], batch["spans"]):
            text, spans = text.as_py().encode(), sorted(spans.as_py(), key=lambda s: s["start"])
            packed, at = [], 0
            for first, piece in pieces(text, WINDOW - 1):
                words = piece.split()
                while at < len(spans) and spans[at]["start"] + spans[at]["count"] + WINDOW - 1 <= first + len(words):
                    begin = spans[at]["start"] - first
                    packed.append(b" ".join(words[begin : begin + spans[at]["count"] + WINDOW - 1]))
                    at += 1
            yield pa.RecordBatch.from_arrays([*(pa.array([s[n] for s in spans], t) for n, t in zip(names, types)), pa.array(packed, pa.binary())], [*names, "words"])


def windows_of(packed: bytes) -> list[bytes]:
    """Every window of a packed string."""
    ends = [i for i, b in enumerate(packed) if b == 32] + [len(packed)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    return [packed[s:e] for s, e in zip(starts, ends[WINDOW - 1 :])]


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings, ordered by bucket, to the places (one, two, at) of windows that a string of an earlier document has too."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("bucket", "one", "two", "first", "words"))))
    found: list[tuple[int, int, int]] = []
    for _, bucket in groupby(rows, key=lambda r: r[0]):
        windows = sorted((w, first, one, two, at) for _, one, two, first, words in bucket for at, w in enumerate(windows_of(words)))
        for _, same in groupby(windows, key=lambda w: w[0]):
            _, earliest, *_ = next(same)
            found += [(one, two, at) for _, first, one, two, at in same if first > earliest]
        if len(found) >= 50_000:
            yield _places(found)
            found = []
    yield _places(found)


def _places(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32())], ["one", "two", "at"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings to their windows' digests."""
    for batch in batches:
        for one, two, first, words in zip(*(batch[c].to_pylist() for c in ("one", "two", "first", "words"))):
            w = next(batch_words(pa.array([words], pa.binary()).cast(pa.string())))
            *_, digest = super_kmers(w.hashes, w.bounds, minimiser=WINDOW)
            n = len(digest)
            columns = [pa.array([one] * n, pa.int64()), pa.array([two] * n, pa.int64()), pa.array([first] * n, pa.int64()), pa.array(np.arange(n, dtype=np.int32)), *(pa.array(np.ascontiguousarray(d)) for d in digest.T)]
            yield pa.RecordBatch.from_arrays(columns, ["one", "two", "first", "at", "w1", "w2"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (.., text, covered) to their word counts and the words outside the covered runs."""
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, covered in zip(batch["text"], batch["covered"]):
            runs, out, total, gone, at, done = sorted((c["start"], c["end"]) for c in covered.as_py() or []), [], 0, 0, 0, 0
            for first, piece in pieces(text.as_py().encode(), 0):
                words = piece.split()
                total += len(words)
                while at < len(runs) and runs[at][0] < total:  # what lies before ``done`` is through
                    start, end = max(runs[at][0], done), min(runs[at][1], total)
                    if start < end:
                        out += words[max(done - first, 0) : start - first]
                        gone, done = gone + end - start, end
                    if runs[at][1] > total:
                        break
                    at += 1
                out += words[max(done - first, 0) :]
                done = max(done, total)
            totals.append(total)
            removed.append(gone)
            kept.append(b" ".join(out))
        columns = [batch["key"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns[1:]], ["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_windows(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs`` (doc_id, text).

    A word goes if a window of 50 words around it also starts in a document with a smaller doc_id; a null doc_id is larger than all. Windows
    are judged on the texts as given. ``kept`` has the other words, joined by one space. Null texts have no words, texts
    of fewer than 50 words keep all, rows with equal doc_id don't affect each other, and long texts are read in pieces.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    path = new_run_dir(spark, "repeated-windows")
    text = F.coalesce("text", F.lit(""))
    key = text_digest(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), text))
    docs = docs.select(key.alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit((1 << 63) - 1)).alias("id"), text.alias("text"))
    spans = materialize(spark, docs.select("key", "id", "text").mapInArrow(_find_spans, _SPANS), f"{path}/spans")

    # Only minimisers of several documents matter.
    shared = spans.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    spans = materialize(spark, spans.join(shared, "bucket", "left_semi"), f"{path}/shared")
    string = ["bucket", "one", "two"]
    strings = materialize(spark, spans.groupBy(*string).agg(F.min("id").alias("first"), F.max("id").alias("last")), f"{path}/strings")

    # Different strings in one bucket may have windows in common, so they travel there.
    mixed = strings.groupBy("bucket").agg((F.count("*") > crowd).alias("crowded"), F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    travel = spans.join(strings.join(mixed, "bucket").select(*string, "first", "crowded"), string).where(F.col("id") == F.col("first"))
    travel = travel.groupBy("key").agg(F.collect_list(F.struct("start", "count", *string, "first", "crowded")).alias("spans"))
    packed = docs.select("key", "text").dropDuplicates(["key"]).join(travel, "key").select("text", "spans").mapInArrow(_pack, _PACKED)
    packed = materialize(spark, packed, f"{path}/packed")
    dealt = packed.where("NOT crowded").select("bucket", "one", "two", "first", "words").repartition("bucket").sortWithinPartitions("bucket")
    place = "one bigint, two bigint, at int"
    again = dealt.mapInArrow(_sort_buckets, place)
    single = packed.where("crowded").select("one", "two", "first", "words").mapInArrow(_single_windows, "one bigint, two bigint, first bigint, at int, w1 bigint, w2 bigint")
    earliest = single.groupBy("w1", "w2").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    again = again.union(single.join(earliest, ["w1", "w2"]).where("first > earliest").select("one", "two", "at"))
    again = again.groupBy("one", "two").agg(F.collect_set("at").alias("places"))

    # A string's later documents lose all of it, its first one those windows that other strings had before.
    judged = strings.join(again, ["one", "two"], "left").where("first < last OR places IS NOT NULL")
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("count") + WINDOW - 1).alias("end")))
    single_runs = F.transform("places", lambda at: F.struct((F.col("start") + at).alias("start"), (F.col("start") + at + WINDOW).alias("end")))
    covered = spans.join(judged, string).select("key", F.when(F.col("id") > F.col("first"), whole).otherwise(single_runs).alias("runs")).where("runs IS NOT NULL")
    covered = covered.groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("covered"))
    return docs.join(covered, "key", "left").select("key", "doc_id", "text", "covered").mapInArrow(_without, "doc_id bigint, n_words bigint, n_removed bigint, kept string")


def documents_without_repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, how many of them earlier documents have in runs of 50, and a digest of the rest."""
    found = without_repeated_windows(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
