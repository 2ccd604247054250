"""Removing long passages that occur more than once, by prefix-free parsing.

Texts are cut into phrases where a rolling hash is least within a window, so equal passages are cut at equal
places. A phrase here is a run of start positions whose windows of ``length`` bytes all hold the same trigger, together
with the bytes of those windows; every window lies in one phrase, and equal windows have equal triggers. A
dictionary of triggers tells which recur, and whether always with the same phrase: then all of the phrase is repeated. Only phrases
with differing contexts are compared byte for byte, by a suffix array over the different phrases of each trigger. Phrases overlap by
``length - 1`` bytes, so the dictionary alone settles the order of suffixes that far; the parse adds how often each phrase occurs and where.

A line that stands in very many different texts gives its trigger as many phrases. These are cut further and dealt by the bytes
around the trigger, so no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers, new_run_dir
from kartwise.llm.near_duplicates import text_digest
from kartwise.llm.words import mix, powers, row_chunks, text_buffers

LENGTH, TRIGGER = 200, 32
# Phrases compared at once, in bytes; a trigger's phrases stay together.
COMPARED_BYTES = 1 << 19
# Phrases of a trigger with more than so many occurrences are cut into pieces, whose windows share all but length / PIECES bytes.
CROWDED, PIECES = 4096, 4
CUT_ROWS = 256
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


class Rolling:
    """Hashes of any stretch of a byte array."""

    _tables: dict[str, np.ndarray] = {}

    def __init__(self, raw: np.ndarray):
        up, down = (self._powers(name, base, len(raw) + 1) for name, base in (("up", _BASE), ("down", _INVERSE)))
        self.sums, self.down = np.zeros(len(raw) + 1, np.uint64), down
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    @classmethod
    def _powers(cls, name: str, base: int, n: int) -> np.ndarray:
        if len(cls._tables.get(name, ())) < n:
            cls._tables[name] = powers(base, max(n, 1 << 20))
        return cls._tables[name][:n]

    def every(self, size: int) -> np.ndarray:
        """Of each stretch of ``size`` bytes."""
        return mix((self.sums[size:] - self.sums[: len(self.sums) - size]) * self.down[: len(self.sums) - size])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def phrases(raw: np.ndarray, edges: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of texts that lie end to end: text number, start, number of windows, trigger hash, phrase hash."""
    none = np.zeros(0, np.int64)
    if len(raw) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    rolling = Rolling(raw)
    trigger = rolling.every(TRIGGER)
    least = (trigger & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(trigger), dtype=np.uint64)
    width, span = length - TRIGGER + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(edges)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
    inside = np.arange(len(at)) + length <= edges[text + 1]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(new & inside)
    # windows that cross into the next text end a run
    count = np.add.reduceat(inside, np.flatnonzero(new))[inside[np.flatnonzero(new)]] if len(start) else none
    where = at[start]
    whole = rolling.of(start, start + count + length - 1)
    return text[start], start - edges[text[start]], count, trigger[where], mix(whole + (where - start).astype(np.uint64))


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_buffers(batch["text"])
    for first, last in row_chunks(offsets):
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]


def _cut(length: int, placed: bool):
    """Scan (digest, text) into phrases, with or without their places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, raw, edges in _texts(batch):
                text, start, count, trigger, phrase = phrases(raw, edges, length)
                if placed:
                    columns = [pa.array(trigger.view(np.int64)), batch["digest"].take(pa.array(first + text)), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["trigger", "digest", "start", "count"])
                else:
                    yield pa.RecordBatch.from_arrays([pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64))], ["trigger", "phrase"])

    return cut


def pieces(phrase: bytes, trigger: int, length: int) -> Iterator[tuple[int, int, int]]:
    """A phrase's windows, parted by the trigger's place in them: key, first byte and end of each piece.

    Equal windows hold the trigger at the same place, so they get into pieces with the same key: a hash of the bytes
    that all windows of such a piece share.
    """
    rolling = Rolling(np.frombuffer(phrase, np.uint8))
    where = int(np.argmax(rolling.every(TRIGGER).view(np.int64) == trigger))
    places = length - TRIGGER + 1
    step = -(-places // PIECES)
    for low in range(0, places, step):
        high = min(low + step, places) - 1
        first, last = max(where - high, 0), min(where - low, len(phrase) - length)
        if first <= last:
            shared = rolling.of(np.array([where - low]), np.array([where - high + length]))
            yield int((shared + np.uint64(low)).view(np.int64)[0]), first, last + length


def _open_phrases(length: int):
    """Texts with their recurring phrases to the bytes of those with differing contexts.

    A phrase that a batch holds often becomes one row with all its places. Those of crowded triggers come in pieces.
    """

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, bytes], list] = {}
            for i in range(batch.num_rows):
                digest, text, copies, own = (batch[c][i].as_py() for c in ("digest", "text", "copies", "phrases"))
                raw = text.encode()
                for p in own:
                    whole = raw[p["start"] : p["start"] + p["count"] + length - 1]
                    parts = pieces(whole, p["trigger"], length) if p["crowded"] else [(p["trigger"], 0, len(whole))]
                    for key, begin, end in parts:
                        phrase = found.setdefault((key, whole[begin:end]), [0, [], []])
                        phrase[0] += copies
                        phrase[1].append(digest)
                        phrase[2].append(p["start"] + begin)
            columns = [[k[0] for k in found], [k[1] for k in found], *([v[i] for v in found.values()] for i in range(3))]
            types = (pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["trigger", "bytes", "copies", "digests", "starts"])

    return opened


def suffix_array(raw: np.ndarray, length: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``places`` in the order of the ``length`` bytes from there, and which of them start like the place before.

    All suffixes are ranked by their first 8 bytes. Joining two or three ranks, as many as fit into 64 bits, then gives
    those by 16 or 24 bytes, and so on. So bytes are compared, not hashes. ``length`` is over 8.
    """
    size = 8
    key = np.lib.stride_tricks.sliding_window_view(raw, size).copy().view(">u8").ravel().astype(np.uint64)
    joined = 3 if len(raw) < 1 << 21 else 2
    bits = np.uint64(64 // joined)
    while size < length:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.zeros(len(order), np.uint64)
        rank[order[1:]] = np.cumsum(ordered[1:] != ordered[:-1])
        reach = min(size * joined, length)
        key = rank[: len(rank) - (reach - size)]
        for step in sorted({min(size * i, reach - size) for i in range(1, joined)}):
            key = key << bits | rank[step : step + len(key)]
        size = reach
    key = key[places]
    order = np.argsort(key)
    same = np.zeros(len(order), bool)
    same[1:] = key[order[1:]] == key[order[:-1]]
    return places[order], same


def repeated_windows(parts: list[bytes], copies: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each phrase, the byte runs covered by windows that some other phrase has too."""
    edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    part = np.repeat(np.arange(len(parts)), np.diff(edges))[: edges[-1] - length + 1]
    inside = np.flatnonzero(np.arange(len(part)) + length <= edges[part + 1])
    order, same = suffix_array(np.frombuffer(b"".join(parts), np.uint8), length, inside)
    repeated = copies[part] > 1
    repeated[order[same]] = repeated[order[:-1][same[1:]]] = True
    starts = inside[repeated[inside]]
    cuts = np.flatnonzero((np.diff(starts) > 1) | (np.diff(part[starts]) > 0)) + 1
    out: list[list[tuple[int, int]]] = [[] for _ in parts]
    for run in np.split(starts, cuts) if len(starts) else ():
        p = part[run[0]]
        out[p].append((int(run[0] - edges[p]), int(run[-1] - edges[p] + length)))
    return out


def _compared(length: int):
    """Phrases sorted by trigger to repeated runs in their texts."""

    def settle(held: dict[bytes, list]) -> pa.RecordBatch:
        runs = repeated_windows(list(held), np.array([p[0] for p in held.values()]), length)
        found = [(d, s + a, s + b) for p, own in zip(held.values(), runs) for a, b in own for digests, starts in p[1] for d, s in zip(digests, starts)]
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.binary(), pa.int32(), pa.int32()))], ["digest", "begin", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = {}, 0, None
        for batch in batches:
            for trigger, raw, copies, digests, starts in zip(*(batch[c].to_pylist() for c in ("trigger", "bytes", "copies", "digests", "starts"))):
                if size >= COMPARED_BYTES and trigger != last:
                    yield settle(held)
                    held, size = {}, 0
                last = trigger
                phrase = held.setdefault(raw, [0, []])
                phrase[0] += copies
                phrase[1].append((digests, starts))
                size += len(raw)
        if held:
            yield settle(held)

    return compare


def kept_bytes(raw: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left without the runs, which may overlap, and the number of maximal removed runs."""
    kept, at, n = [], 0, 0
    for begin, end in sorted(runs):
        if begin > at or not n:
            kept.append(raw[at:begin])
            n += 1
        at = max(at, end)
    return b"".join([*kept, raw[at:]]), n


def _without(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # texts with their phrases are made into objects a few rows at a time
        for batch in (b.slice(i, CUT_ROWS) for b in batches for i in range(0, b.num_rows, CUT_ROWS)):
            kept, spans = [], []
            for text, found, runs in zip(*(batch[c].to_pylist() for c in ("text", "phrases", "runs"))):
                sure = [(p["start"], p["start"] + p["count"] + length - 1) for p in found if not p["differs"]]
                rest, n = kept_bytes(text.encode(), sure + [(r["begin"], r["end"]) for r in runs or ()])
                kept.append(rest)
                spans.append(n)
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["digest", "kept", "n_spans"])

    return cut


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(digest, kept, n_spans) for each different text of ``docs`` that holds repeated passages.

    Every byte is removed that lies in a string of ``length`` bytes which also starts elsewhere, in
    this text or another; all its occurrences go. ``kept`` has the bytes that are left, ``n_spans``
    counts maximal removed runs. Texts that aren't listed stay whole. Null counts as empty. Matches never cross texts.
    """
    spark = docs.sparkSession
    ensure_on_workers(spark)
    path = new_run_dir(spark, "repeated-text")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    named = docs.select(text_digest("text").alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    seen = named.select("digest", "text").mapInArrow(_cut(length, False), "trigger bigint, phrase bigint")
    seen = seen.groupBy("trigger").agg(F.min("phrase").alias("least"), F.max("phrase").alias("most"), F.count("*").alias("n"))
    recurring = seen.where(F.col("n") > 1).select("trigger", (F.col("least") != F.col("most")).alias("differs"), (F.col("n") > CROWDED).alias("crowded"))
    recurring = written(recurring, "recurring")
    placed = named.mapInArrow(_cut(length, True), "trigger bigint, digest binary, start int, count int").join(recurring, "trigger")
    placed = placed.groupBy("digest").agg(F.collect_set(F.struct("trigger", "start", "count", "differs", "crowded")).alias("phrases"))
    texts = named.groupBy("digest").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    texts = written(texts.join(placed, "digest"), "texts")

    compared = texts.select("digest", "text", "copies", F.filter("phrases", lambda p: p.differs).alias("phrases")).where(F.size("phrases") > 0)
    compared = compared.mapInArrow(_open_phrases(length), "trigger bigint, bytes binary, copies bigint, digests array<binary>, starts array<int>")
    compared = compared.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_compared(length), "digest binary, begin int, end int")
    runs = compared.groupBy("digest").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    cut = texts.join(runs, "digest", "left").select("digest", "text", "phrases", "runs").mapInArrow(_without(length), "digest binary, kept binary, n_spans bigint")
    return cut.where(F.col("n_spans") > 0)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it recurs in 200 bytes or more, and a digest of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    cut = without_repeats(docs).select("digest", F.octet_length("kept").alias("left"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text_digest("text").alias("digest"), F.sha2(text, 256).alias("whole"))
    return rows.join(cut, "digest", "left").select(
        "doc_id", "n_bytes", F.coalesce(F.col("n_bytes") - F.col("left"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"), F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; a character that a cut splits goes too.

    All rows stay, and an n_chars column follows the text.
    """
    cut = without_repeats(docs, length).select("digest", F.col("kept").cast("string").alias("kept"))
    whole = F.when(F.is_valid_utf8("kept"), F.col("kept")).otherwise(F.replace(F.make_valid_utf8("kept"), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("")))
    rows = docs.select(text_digest("text").alias("digest"), F.struct("*").alias("doc")).join(cut, "digest", "left")
    text = F.when(F.col("kept").isNotNull(), whole).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return rows.select(*(changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
