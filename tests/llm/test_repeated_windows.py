"""Windows of words that earlier documents have too, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from kartwise.llm import repeated_windows as rw

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs: list[tuple]) -> Counter:
    order = lambda i: float("inf") if i is None else i
    earliest: dict[tuple, float] = {}
    split = [(i, WORD.findall(t or "")) for i, t, *_ in docs]
    for i, words in split:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            earliest[window] = min(earliest.get(window, order(i)), order(i))
    out = Counter()
    for i, words in split:
        gone = np.zeros(len(words), bool)
        for at in range(len(words) - 49):
            if earliest[tuple(words[at : at + 50])] < order(i):
                gone[at : at + 50] = True
        out[(i, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone) if not g))] += 1
    return out


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Texts that share a passage of 60 words in different surroundings, copies, and odd ones."""
    draw = random.Random(3)
    say = lambda n: [draw.choice("abcdefghij") * draw.randint(1, 3) for _ in range(n)]
    passage, loop = say(60), say(3)
    texts = [" ".join(say(draw.randint(0, 40)) + passage[: draw.choice([49, 50, 55, 60])] + say(draw.randint(0, 90))) for _ in range(40)]
    texts += [None, "", " \n", "é " * 70, " ".join(loop * 40), "\t".join(loop * 30), " ".join(["same"] * 51), " ".join(["same"] * 50), texts[3], texts[3] + " end", texts[5].upper()]
    rows = [(i * 7 % 53, t, "clash", 1) for i, t in enumerate(texts)]
    return [*rows, rows[4], (rows[5][0], rows[6][1], "", 2), (None, texts[0], "", 3), (None, " ".join(say(80)), "", 3)]


@pytest.mark.parametrize("crowd", [3, 20_000])
def test_removed_words_match_brute_force(spark, docs, crowd):
    found = rw.without_repeated_windows(spark.createDataFrame(docs, "doc_id int, text string, key string, id int"), crowd)
    assert Counter(map(tuple, found.collect())) == expected(docs)


def test_no_documents(spark):
    assert rw.without_repeated_windows(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_pieces_hold_every_window_once():
    words = [f"w{i}".encode() * (1 + i % 3) for i in range(900)] + [b"x" * 5000]
    text = b"  ".join(words)
    for overlap in (0, 49):
        cut = list(rw.pieces(text, overlap, 700))
        assert len(cut) > 10 and all(words[first : first + len(p.split())] == p.split() for first, p in cut)
        windows = [first + i for first, p in cut for i in range(len(p.split()) - overlap)]
        assert windows == list(range(len(words) - overlap))
