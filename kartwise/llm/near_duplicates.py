"""Near-duplicate texts by order MinHash.

A text's k-mers are its runs of five words, labelled with how often they occurred before. Each sketch draws
the few least of them under its own hash function and hashes them in text order, so texts share a sketch when their
k-mers agree in content and order. Two texts are linked when the k-mers that align in order are at least 0.8 of all
k-mers of both, and classes are the connected components of the links.

Of the texts that share a sketch, each is first aligned with their hub, the text that shares most sketches with others. That puts most copies in
one class, and texts of one class need not be compared. Then all other pairs that share a sketch are aligned, unless counts of their
k-mers show that they can't be similar. Texts outside their group's largest class have these counts compared with the whole group's, so the
comparisons, though not the pairs that are left, grow with the square of a large group of texts that are alike but not similar enough.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers, new_run_dir
from kartwise.llm.words import batch_words, grams, mix

KMER_WORDS = 5
LEAST_SIMILARITY = 0.8
# Sketches for each text, and k-mers in a sketch. Texts of similarity 0.8 share one of them in all but one or two of 10,000 cases.
SKETCHES, DRAWN = 24, 5
# Few k-mers make five in common rare, or impossible, so texts of up to SHORT k-mers also have sketches of two.
SHORT, SHORT_SKETCHES, SHORT_DRAWN = 40, 12, 2
# An alignment may shift by this share of both texts' k-mers, as far as texts of similarity 0.6 can.
BAND = 0.25
# Columns of a text's parities, and classes of k-mers in its finer ones.
PARITIES = [f"odd{i}" for i in range(8)]
FINE = 4096

_FACTORS = mix(np.arange(1, SKETCHES + SHORT_SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def plain_kmers(words: np.ndarray) -> np.ndarray:
    """Hashes of the text's k-mers in order; a text of fewer words is one k-mer."""
    return grams(words, min(KMER_WORDS, max(len(words), 1)))


def labelled(g: np.ndarray) -> np.ndarray:
    """K-mers made distinct by how often each occurred before."""
    order = np.argsort(g, kind="stable")
    again = np.flatnonzero(np.diff(g[order]) == 0) + 1
    if len(again):
        place = np.arange(len(g))
        fresh = np.ones(len(g), bool)
        fresh[again] = False
        g = g.copy()
        g[order] += (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return g


def labelled_kmers(words: np.ndarray) -> np.ndarray:
    return labelled(plain_kmers(words))


def _least_in_order(kmers: np.ndarray, factors: np.ndarray, drawn: int) -> np.ndarray:
    drawn = min(drawn, len(kmers))
    keys = ((kmers[None, :] * factors[:, None]) >> np.uint64(32)).astype(np.uint32)
    least = np.argpartition(keys, drawn - 1, axis=1)[:, :drawn] if drawn < len(kmers) else np.tile(np.arange(drawn), (len(factors), 1))
    found = kmers[np.sort(least, axis=1)]
    h = factors.copy()
    for i in range(drawn):
        h = mix(h * np.uint64(31) + found[:, i])
    return h


def order_sketches(kmers: np.ndarray) -> np.ndarray:
    """One hash for each sketch, more for short texts; none for a text without words."""
    if not len(kmers):
        return np.zeros(0, np.uint64)
    usual = _least_in_order(kmers, _FACTORS[:SKETCHES], DRAWN)
    return np.append(usual, _least_in_order(kmers, _FACTORS[SKETCHES:], SHORT_DRAWN)) if len(kmers) <= SHORT else usual


def longest_common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest sequence that both ``a`` and ``b`` hold in order, by bit vectors over ``b``."""
    values, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(numbers[len(a) :], kind="stable")
    ends = np.searchsorted(numbers[len(a) :][order], np.arange(len(values) + 1))

    @lru_cache(256)
    def places(number: int) -> int:
        found = np.zeros(len(b), np.uint8)
        found[order[ends[number] : ends[number + 1]]] = 1
        return int.from_bytes(np.packbits(found, bitorder="little").tobytes(), "little")

    full = row = (1 << len(b)) - 1
    for number in numbers[: len(a)].tolist():
        if met := row & places(number):
            row = ((row + met) | (row - met)) & full
    return len(b) - row.bit_count()


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Labelled k-mers aligned in order within the band, as a share of all k-mers of both texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= BAND * (len(a) + len(b))
    in_a, in_b = in_a[near], in_b[near]
    chain = in_b[np.argsort(in_a)]
    aligned = len(chain)
    if aligned and (np.diff(chain) < 0).any():  # the longest rising run through the positions
        tails: list[int] = []
        for x in chain.tolist():
            i = bisect_left(tails, x)
            tails[i : i + 1] = [x]
        aligned = len(tails)
    return aligned / (len(a) + len(b) - aligned)


def text_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Plain k-mers of two texts aligned in order, as a share of all k-mers of both.

    Labels tie a k-mer's first occurrence to the first one in the other text, which may not be the one in line. So where labelled
    k-mers fall short only by their order, and some repeat, the plain ones are aligned.
    """
    x, y = labelled(a), labelled(b)
    s, both = aligned_similarity(x, y), len(a) + len(b)
    if s < LEAST_SIMILARITY and any(len(np.unique(k)) < len(k) for k in (a, b)):
        shared = len(np.intersect1d(x, y, assume_unique=True))
        if shared >= LEAST_SIMILARITY * (both - shared):
            aligned = longest_common(a, b)
            return aligned / (both - aligned)
    return s


def parities(kmers: np.ndarray, classes: int = 64 * len(PARITIES)) -> np.ndarray:
    """For each of so many classes of k-mers, whether the text has an odd number of them, as 64-bit values.

    Two texts differ in at most as many of these bits as they have k-mers that the other one lacks. More classes come closer to that number.
    """
    odd = np.bincount((kmers >> np.uint64(20)).astype(np.int64) & (classes - 1), minlength=classes) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _kmers_of(texts: pa.Array, kmers: Callable[[np.ndarray], np.ndarray] = labelled_kmers) -> Iterator[np.ndarray]:
    for w in batch_words(texts):
        for a, b in zip(w.bounds, w.bounds[1:]):
            yield kmers(w.hashes[a:b])


def text_digest(text: str | Column) -> Column:
    """16 bytes that stand for a text; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def components(links: DataFrame, path: str) -> DataFrame:
    """(node, label) for the ends of the links (a, b); the label is the component's least node.

    Each round, every node takes the least label among its neighbours', then its label's label, so long chains
    fold up fast. Rounds are written below ``path``, and end when nothing changes.
    """
    spark = links.sparkSession
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")).write.parquet(f"{path}/labels-0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{path}/labels-{turn}")
        around = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        stepped = labels.join(around, F.col("node") == F.col("a")).select("node", F.least("label", "near").alias("next"), F.col("label").alias("old"))
        above = labels.select(F.col("node").alias("n"), F.col("label").alias("up"))
        turn += 1
        stepped.join(above, F.col("next") == F.col("n"), "left").select("node", F.coalesce("up", "next").alias("label"), (F.coalesce("up", "next") != F.col("old")).alias("changed")).write.parquet(f"{path}/labels-{turn}")
        done = spark.read.parquet(f"{path}/labels-{turn}")
        if not done.where("changed").head(1):
            return done.select("node", "label")


def sketch_groups(sketched: DataFrame) -> DataFrame:
    """(sketch, digest, kmers, n) for the sketches that n texts share, n being two at least."""
    rows = sketched.select("digest", "kmers", F.posexplode("sketches").alias("place", "sketch")).select("digest", "kmers", F.xxhash64("place", "sketch").alias("sketch"))
    return rows.join(rows.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1"), "sketch")


def group_hubs(members: DataFrame) -> DataFrame:
    """(sketch, hub): of the texts that share a sketch, the one that meets most others in all its groups.

    An original shares more sketches with its edited copies than they do with each other, so they all meet it.
    """
    met = members.groupBy("digest").agg(F.sum("n").alias("met"))
    hubs = members.join(met, "digest").groupBy("sketch").agg(F.max(F.struct("met", "digest")).alias("hub"))
    return hubs.select("sketch", F.col("hub.digest").alias("hub"))


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Different texts (a, b) that share a sketch: each with the hub of the group. :func:`remaining_pairs` has the others."""
    pairs = members.join(group_hubs(members), "sketch").where(F.col("digest") != F.col("hub"))
    return pairs.select(F.least("digest", "hub").alias("a"), F.greatest("digest", "hub").alias("b")).distinct()


def remaining_pairs(members: DataFrame, sketched: DataFrame, labels: DataFrame) -> DataFrame:
    """All other pairs (a, b) that share a sketch and may be similar, unless both are in one class already.

    ``labels`` has the classes that the links with hubs make. Only pairs whose numbers of k-mers or :data:`PARITIES` rule out a link are left out.
    """
    placed = members.join(labels, F.col("digest") == F.col("node"), "left").select("sketch", "digest", F.coalesce("label", "digest").alias("label"))
    groups = placed.groupBy("sketch").agg(F.mode("label", True).alias("largest"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    placed = placed.join(groups.select("sketch", "largest"), "sketch").withColumn("apart", F.col("label") != F.col("largest")).drop("largest")
    placed = placed.join(sketched.select("digest", "kmers", *PARITIES, "fine"), "digest")
    one, other = (placed.select("sketch", *(F.col(c).alias(f"{c}_{side}") for c in placed.columns if c != "sketch")) for side in "ab")
    most = (1 - LEAST_SIMILARITY) / (1 + LEAST_SIMILARITY) * (F.col("kmers_a") + F.col("kmers_b")) + 1e-6
    differ = sum((F.bit_count(F.col(f"{p}_a").bitwiseXOR(F.col(f"{p}_b"))) for p in PARITIES), F.lit(0))
    differ_finely = F.aggregate(F.zip_with("fine_a", "fine_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)
    alike = (F.col("label_a") != F.col("label_b")) & (~F.col("apart_b") | (F.col("digest_a") < F.col("digest_b")))
    alike &= F.least("kmers_a", "kmers_b") >= LEAST_SIMILARITY * F.greatest("kmers_a", "kmers_b")
    alike &= (differ <= most) & (differ_finely <= most)  # the finer ones take longer, so they come last
    pairs = one.where("apart_a").join(other, "sketch").where(alike)
    return pairs.select(F.least("digest_a", "digest_b").alias("a"), F.greatest("digest_a", "digest_b").alias("b")).distinct()


def score_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of digests with the similarity s of their texts; ``texts`` has each digest once."""
    one = texts.select(F.col("digest").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("digest").alias("b"), F.col("text").alias("text_b"))

    @F.arrow_udf("double")
    def similarity(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([text_similarity(p, q) for p, q in zip(_kmers_of(x, plain_kmers), _kmers_of(y, plain_kmers))], pa.float64())

    return pairs.join(one, "a").join(other, "b").select(*pairs.columns, similarity("text_a", "text_b").alias("s"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """(digest, class): for each different text of ``docs`` the least digest of its class."""
    spark = docs.sparkSession
    ensure_on_workers(spark)
    path = new_run_dir(spark, "near-duplicates")

    @F.arrow_udf(f"struct<kmers: int, sketches: array<bigint>, {', '.join(f'{p}: bigint' for p in PARITIES)}, fine: array<bigint>>")
    def sketches(texts: pa.Array) -> pa.Array:
        found = [(len(k), order_sketches(k).view(np.int64), parities(k), parities(k, FINE)) for k in _kmers_of(texts)]
        counts, drawn, bits, fine = zip(*found) if found else ([], [], [], [])
        bits = np.array(bits, np.int64).reshape(-1, len(PARITIES))
        columns = [pa.array(counts, pa.int32()), pa.array(drawn, pa.list_(pa.int64())), *map(pa.array, bits.T.copy()), pa.array(fine, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["kmers", "sketches", *PARITIES, "fine"])

    docs.select(text_digest("text").alias("digest"), sketches("text").alias("s")).select("digest", "s.*").dropDuplicates(["digest"]).write.parquet(f"{path}/sketched")
    sketched = spark.read.parquet(f"{path}/sketched")
    texts = docs.select(text_digest("text").alias("digest"), "text").dropDuplicates(["digest"])

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    members = written(sketch_groups(sketched), "members")
    links = written(score_pairs(written(candidate_pairs(members), "pairs"), texts).where(F.col("s") >= LEAST_SIMILARITY), "links")
    joined = components(links, f"{path}/with-hubs")
    others = written(remaining_pairs(members, sketched, joined), "other-pairs")
    if others.head(1):
        more = written(score_pairs(others, texts), "others-scored").where(F.col("s") >= LEAST_SIMILARITY)
        joined = components(links.union(more), f"{path}/components")
    return sketched.join(joined, F.col("digest") == F.col("node"), "left").select("digest", F.coalesce("label", "digest").alias("class"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its class: the smallest doc_id among its near and exact copies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    classes = duplicate_classes(docs)
    placed = docs.select("doc_id", text_digest("text").alias("digest")).join(classes, "digest").select("doc_id", "class")
    named = placed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return placed.join(named, "class").select("doc_id", "class_id", "class_size")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near and exact copies: that with the smallest doc_id, null last."""
    classes = duplicate_classes(docs)
    placed = docs.select("doc_id", text_digest("text").alias("digest")).join(classes, "digest")
    first = placed.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")).alias("first"))
    first = first.select(F.col("first.digest").alias("digest"), F.col("first.doc_id").alias("id"))
    rows = docs.select(text_digest("text").alias("digest"), F.struct("*").alias("doc"))
    kept = rows.join(first, "digest").where(F.col("doc.doc_id").eqNullSafe(F.col("id")))
    return kept.dropDuplicates(["digest"]).select("doc.*")
