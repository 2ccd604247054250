"""Words and their misspellings against brute force. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from kartwise.llm import spelling_variants as sv


def edits(word: str, letters: str) -> set[str]:
    """Every string with one error against ``word``."""
    out = {word[:i] + word[i + 1 :] for i in range(len(word))}
    for a in letters:
        out |= {word[:i] + a + word[i + 1 :] for i in range(len(word))} | {word[:i] + a + word[i:] for i in range(len(word) + 1)}
    return out - {word}


def expected(words: dict[str, int]) -> set[tuple]:
    letters, forms = "".join(sorted(set("".join(words)))), {}
    for word, n in words.items():
        near = sorted((w for w in edits(word, letters) if w in words), key=lambda w: (-words[w], w))
        form = near[0] if near and words[near[0]] >= 5 * n else None
        forms[word] = (form, len(near))
    out = set()
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        out.add((word, form, root, words[word], n_near, words.get(form)))
    return out


def made_up_words(seed: int) -> dict[str, int]:
    draw = random.Random(seed)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(2, 7))): draw.choice([1, 2, 5, 25, 26, 125, 700]) for _ in range(150)}
    return words | {"ab": 5, "aab": 5, "aaaaaaaa": 1000, "aaaaaaa": 200, "aaaaaa": 40, "aaaaa": 8, "aaaa": 1}


def test_forms_match_brute_force_for_any_block_size(spark):
    words = made_up_words(1)
    texts = [(f"{w.upper() if w.isascii() else w}, {w}! 7{w}",) for w, n in words.items() for _ in range(n)]
    texts = spark.createDataFrame([*texts, (None,), ("",), ("1 2 -",)], "text string")
    thrice = {w: 3 * n for w, n in words.items()}
    for block in (3, 8192):
        found = sv.variant_forms(texts, least_letters=2, least_count=1, block=block)
        assert Counter(map(tuple, found.collect())) == Counter(expected(thrice))


def test_rare_short_and_foreign_words_are_left_out(spark):
    texts = spark.createDataFrame([("letter letter LETTER Letter letter other шесть шесть шесть шесть шесть шесть",), ("tiny " * 9,)], "text string")
    assert [tuple(r) for r in sv.variant_forms(texts).collect()] == [("letter", None, "letter", 5, 0, None)]
    assert sv.variant_forms(texts.limit(0)).count() == 0


def test_pieces_of_long_texts_keep_words_whole():
    text = ("Abc é" + "x" * 300 + " ") * 9000
    found = Counter(w for some in sv.runs(text) for w in some)
    assert found == {"abc": 9000, "é" + "x" * 300: 9000}


def test_chains_are_followed_to_their_end(spark, scratch):
    links = spark.createDataFrame([(str(i), str(i + 1)) for i in range(11)] + [("side", "5")], "word string, root string")
    assert {r.root for r in sv.follow(links, scratch + "/roots").collect()} == {"11"}
    assert sv.follow(links.where(F.lit(False)), scratch + "/none").count() == 0
