"""Share of similar pairs that end in one class, against all pairs of families of edited copies. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from kartwise.llm import near_duplicates as nd


def edited(draw: random.Random, words: list[str], changes: int) -> list[str]:
    out = list(words)
    for place in draw.sample(range(len(out)), changes):
        out[place] = f"new{draw.randrange(10**9)}"
    return out


def family(kind: str, size: int, seed: int) -> list[str]:
    """Copies of one original, copies of copies, or loose relatives with a near copy each."""
    draw = random.Random(seed)
    base = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(120)]
    out = [base]
    for i in range(size - 1):
        if kind == "copies":
            out.append(edited(draw, base, 2))
        elif kind == "copies of copies":
            out.append(edited(draw, draw.choice(out), 2))
        else:
            out.append(edited(draw, base, 6) if i % 2 else edited(draw, out[-1], 1))
    return [" ".join(words) for words in out]


@pytest.fixture(scope="module")
def families(spark):
    texts = {kind: family(kind, 250, i) for i, kind in enumerate(("copies", "copies of copies", "loose relatives"))}
    rows = spark.createDataFrame([(t,) for some in texts.values() for t in some], "text string")
    return texts, {bytes(r.digest): bytes(r["class"]) for r in nd.duplicate_classes(rows).collect()}


@pytest.mark.parametrize("kind", ["copies", "copies of copies", "loose relatives"])
def test_similar_pairs_share_a_class(families, kind):
    texts, classes = families
    placed = [classes[hashlib.sha256(t.encode()).digest()[:16]] for t in texts[kind]]
    kmers = list(nd._kmers_of(pa.array(texts[kind])))
    links = [a == b for (x, a), (y, b) in itertools.combinations(zip(kmers, placed), 2) if nd.aligned_similarity(x, y) >= nd.LEAST_SIMILARITY]
    assert len(links) > 100 and sum(links) >= 0.99 * len(links)


def test_pairs_grow_with_the_texts(spark):
    for size in (100, 400):
        members = [(s, bytes([t // 256, t % 256]), 10, size) for t in range(size) for s in range(5)]
        pairs = nd.candidate_pairs(spark.createDataFrame(members, "sketch long, digest binary, kmers int, n long"))
        assert pairs.count() == size - 1


def sketched_rows(spark, kmers: dict[bytes, np.ndarray]):
    rows = [(d, len(k), *nd.parities(k).tolist(), nd.parities(k, nd.FINE).tolist()) for d, k in kmers.items()]
    return spark.createDataFrame(rows, f"digest binary, kmers int, {', '.join(f'{p} long' for p in nd.PARITIES)}, fine array<long>")


def test_texts_far_from_their_hub_are_compared(spark):
    """x and y share a sketch with h, which meets most others, and neither is linked to it."""
    h, x, y, z = b"h", b"x", b"y", b"z"
    members = spark.createDataFrame([(1, h, 100, 3), (1, x, 100, 3), (1, y, 100, 3), (2, h, 100, 2), (2, z, 100, 2)], "sketch long, digest binary, kmers int, n long")
    kmers = np.random.default_rng(5).integers(0, 1 << 63, 200).astype(np.uint64)
    of = {h: kmers[100:], x: kmers[:100], y: kmers[5:105], z: kmers[100:]}
    sketched = sketched_rows(spark, of)
    found = lambda labels: {(bytes(r.a), bytes(r.b)) for r in nd.remaining_pairs(members, sketched, spark.createDataFrame(labels, "node binary, label binary")).collect()}
    assert {(bytes(r.a), bytes(r.b)) for r in nd.candidate_pairs(members).collect()} == {(h, x), (h, y), (h, z)}
    assert found([(h, h), (z, h)]) == {(x, y)}
    assert found([(h, h), (z, h), (x, x), (y, x)]) == set()


def test_loose_relatives_leave_only_similar_pairs(spark):
    """Made-up k-mers: 120 long texts that have 0.67 of them in common two by two, and each tenth one a near copy besides."""
    draw = np.random.default_rng(7)
    fresh = lambda n: draw.integers(0, 1 << 63, n).astype(np.uint64)
    base = fresh(800)
    of = {f"{i:03}".encode(): np.concatenate([base, fresh(200)]) for i in range(120)}
    near = {d + b"+": np.concatenate([k[:-50], fresh(50)]) for d, k in list(of.items())[::10]}
    of |= near
    members = spark.createDataFrame([(s, d, 1000, len(of)) for s in range(3) for d in of], "sketch long, digest binary, kmers int, n long")
    labels = spark.createDataFrame([(b"000", b"000")], "node binary, label binary")
    pairs = {(bytes(r.a), bytes(r.b)) for r in nd.remaining_pairs(members, sketched_rows(spark, of), labels).collect()}
    assert pairs == {(d[:-1], d) for d in near}


def test_a_passage_repeated_in_front_keeps_texts_similar(spark):
    """Made-up texts; the second begins with the passage that ends both."""
    passage, body = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("p", 30), ("b", 170)))
    rows = spark.createDataFrame([(b"a", f"{body} {passage}"), (b"b", f"{passage} {body} {passage}")], "digest binary, text string")
    pairs = spark.createDataFrame([(b"a", b"b")], "a binary, b binary")
    # all 196 k-mers of the first text, and 30 more in the second
    assert nd.score_pairs(pairs, rows).first().s == pytest.approx(196 / 226)


def test_longest_common_run_equals_a_plain_search():
    def plain(a: list[int], b: list[int]) -> int:
        row = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
        return row[-1]

    draw = random.Random(3)
    for kinds in (1, 2, 5, 60) * 20:
        a, b = ([draw.randrange(kinds) for _ in range(draw.randint(1, 90))] for _ in "ab")
        assert nd.longest_common(np.array(a, np.uint64), np.array(b, np.uint64)) == plain(a, b)
