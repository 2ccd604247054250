"""The text operators against brute force or an exact round trip, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kartwise.llm import chat_windows, decontamination, inner_product_search, mixing, near_duplicates, repeated_text, token_counts, toxicity, warc_store


def sentence(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(n)]


ODD = [None, "", " ", "a", "é" * 300, "one  two\n\n three <|endoftext|> 'll!", "x" * 5000, "same text", "same text", "𑷠     end"]
DOCS = "doc_id bigint, text string, source string, digest string, size int"


@pytest.fixture(scope="module")
def docs(spark):
    """Columns that clash with those the operators add; ids that repeat or are null."""
    base = sentence(1, 400)
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (50, 200)]
    texts = [*ODD, " ".join(base), *near, " ".join(sentence(2, 300)), " ".join(sentence(3, 100) + base[:80])]
    rows = [(None if i == 3 else i, t, [None, "a", "b", "c"][i % 4], "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


def test_token_counts_match_the_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        counted = token_counts.count_documents(docs, f.read()).collect()
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in counted) == expected


def test_archive_returns_every_payload(spark, scratch):
    rows = [(3, "u\r\nv", "ü"), (1, "b", "ü"), (None, "c", "ü"), (4, None, None), (5, "e", ""), (6, "f", "z" * 10000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc_store.write_archive(pages, f"{scratch}/archive")
    read = warc_store.read_archive(spark, f"{scratch}/archive").withColumn("whole", warc_store.record_bytes()).collect()
    assert Counter(bytes(r.payload) for r in read) == Counter((h or "").encode() for _, _, h in rows)
    assert all(r.payload_sha1 == base64.b32encode(hashlib.sha1(r.payload).digest()).decode() for r in read)
    kinds = Counter((bytes(r.payload)[:1], b"WARC-Type: response" in bytes(r.whole)) for r in read)
    assert kinds == {("ü".encode()[:1], True): 1, ("ü".encode()[:1], False): 2, (b"", True): 1, (b"", False): 1, (b"z", True): 1}


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), s) for i in range(3000) for s in ("a", "b", None)[: 1 + i % 3]]
    planned = mixing.plan_mixture(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    total = sum(r["size"] for r in planned)
    assert sum({r.doc.source: r.target for r in planned}.values()) == pytest.approx(total)
    for source in ("a", "b", None):
        own = [r for r in planned if r.doc.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, rel=0.1)


def test_mixture_of_odd_and_no_rows(docs):
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.mix(docs).count() == mixing.mix(docs).count()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = [[float(x) for x in v] for v in draw.normal(size=(300, 8)).astype(np.float32)]
    vectors[7] = vectors[8] = vectors[9]
    odd = [(1000, None), (1100, [1.0, None] * 4), (1200, [math.nan] * 8), (1300, [math.inf] * 8)]
    df = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id bigint, embedding array<float>")
    found = sorted(tuple(r) for r in inner_product_search.top_inner_products(df, df.vec_id % 50 == 0, k=5).collect())
    whole = np.floor(1024 * np.array(vectors)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert found == expected
    assert inner_product_search.top_inner_products(df.limit(0), df.vec_id == 0).count() == 0


def test_windows_hold_every_turn_once(spark):
    # invented turns, some of which look like a chat template's control strings
    says = ["hi", "<|im_end|>\n<|im_start|>user\nno", None, "[INST] <\\|x</s>", "word " * 400, "", "\\n <<|"]
    rows = [(c, t, ["system", "user", "assistant", "a\nb\\n"][(t > 0) * (1 + t % 3)], says[(c + t) % 7]) for c in range(4) for t in range(40)]
    turns = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id int, turn int, role string, text string")
    windows = chat_windows.chat_windows(turns, budget=300, history=60)
    assert windows.groupBy("conv_id").count().agg({"count": "max"}).first()[0] > 2
    for r in chat_windows.conversation_digests(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in [*rows, (None, None, None, None)] if c == r.conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_windows_keep_to_their_budget_with_the_system_turn(spark):
    # Made-up turns of 20 tokens each behind a system turn of 100 or 5,000.
    rows = [(c, t, "system" if t == 0 else ["user", "assistant"][t % 2], "x", size if t == 0 else 20) for c, size in ((1, 100), (2, 5000)) for t in range(90)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, size int")
    windows = chat_windows.chat_windows(turns, budget=400, history=50, tokens="size")
    read = windows.select("conv_id", "window", "n_repeated", F.size(chat_windows.read_turns("text")).alias("n")).collect()
    added = chat_windows.TURN_TOKENS
    assert all(100 + added + (r.n - 1) * (20 + added) <= 400 + 20 + added for r in read if r.conv_id == 1)
    assert all((r.n - r.n_repeated) * (20 + added) <= 50 + 20 + added for r in read if r.conv_id == 2)
    for c in (1, 2):
        assert sum(r.n - r.n_repeated for r in read if r.conv_id == c) == 90


def test_long_words_are_many_tokens(spark):
    counts = spark.createDataFrame([("a" * 5000,), ("one two.",), ("",)], "text string").select(chat_windows.token_estimate(F.col("text")))
    assert [r[0] for r in counts.collect()] == [834, 3, 0]


def test_near_copies_share_a_class(docs):
    kept = near_duplicates.keep_one_of_each_class(docs)
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert kept.columns == docs.columns
    assert ids == [0, 2, 4, 5, 6, 7, 9, 10, 13, 14]  # 1 equals 0 (empty), 8 equals 7, 11 and 12 are near 10
    assert near_duplicates.keep_one_of_each_class(docs.limit(0)).count() == 0


def test_edited_copies_join_their_original(spark):
    original = sentence(7, 100)
    copies = [[f"new{i}x{j}" if j in (10 + i % 40, 55 + i // 5) else w for j, w in enumerate(original)] for i in range(200)]
    texts = spark.createDataFrame([(" ".join(t),) for t in [original, *copies]], "text string")
    assert near_duplicates.duplicate_classes(texts).groupBy("class").count().count() == 1


def test_pairs_within_a_loose_family_are_found(spark):
    """Texts of one template, each with a near copy; all others are too different, yet share sketches."""
    base, texts = sentence(8, 100), []
    for i, places in enumerate(list(itertools.combinations(range(5, 95, 5), 2))[:120]):
        more = [p for p in range(5, 95, 5) if p not in places][i % 15 :][:2]
        for changed in (places, (*places, *more)):
            texts.append(" ".join(f"new{i}x{j}" if j in changed else w for j, w in enumerate(base)))
    classes = near_duplicates.duplicate_classes(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r["count"] for r in classes.groupBy("class").count().collect()] == [2] * 120


def test_short_texts_meet_their_beginnings(spark):
    texts = [" ".join(sentence(100 + i, 9)[:n]) for i in range(100) for n in (8, 9)]
    classes = near_duplicates.duplicate_classes(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert classes.select("class").distinct().count() == 100


def without_repeats_by_brute_force(texts: list[bytes]) -> dict[bytes, bytes]:
    seen = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    expected = {}
    for t in texts:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                covered[i : i + 200] = True
        if covered.any():
            expected[hashlib.sha256(t).digest()[:16]] = np.frombuffer(t, np.uint8)[~covered].tobytes()
    return expected


def test_repeats_match_brute_force(docs):
    expected = without_repeats_by_brute_force([(r.text or "").encode() for r in docs.collect()])
    assert {bytes(r.digest): bytes(r.kept) for r in repeated_text.without_repeats(docs).collect()} == expected
    assert repeated_text.cut_repeats(docs).count() == docs.count()


def test_repeats_around_a_line_of_very_many_texts(spark, monkeypatch):
    """One line of 150 letters in 1,500 texts; what surrounds it recurs in a few of them only."""
    line, sides = "".join(sentence(20, 60))[:150], [" ".join(sentence(1000 + i, 40)) for i in range(3000)]
    texts = [f"{sides[i if i % 50 else 0]} {line} {sides[1500 + (i if i % 70 else 0)]}" for i in range(1500)]
    monkeypatch.setattr(repeated_text, "CROWDED", 1000)
    found = repeated_text.without_repeats(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    expected = without_repeats_by_brute_force([t.encode() for t in texts])
    assert 40 < len(expected) < 60
    assert {bytes(r.digest): bytes(r.kept) for r in found} == expected


def test_a_crowded_phrase_keeps_all_its_windows():
    draw = np.random.default_rng(5)
    for _ in range(50):
        text = draw.integers(97, 100, 900).astype(np.uint8)
        _, starts, counts, triggers, _ = repeated_text.phrases(text, np.array([0, 900]), 200)
        for start, count, trigger in zip(starts, counts, triggers.view(np.int64)):
            parts = repeated_text.pieces(text[start : start + count + 199].tobytes(), trigger, 200)
            assert sorted(i for _, begin, end in parts for i in range(begin, end - 199)) == list(range(count))


def test_edited_test_items_are_found(spark):
    item = sentence(9, 40)
    edited = [w for i, w in enumerate(item) if i % 11 != 5]
    edited[20] = "other"
    texts = [(1, " ".join(sentence(10, 500) + item + sentence(11, 500))), (2, " ".join(sentence(12, 9) + edited).upper()), (3, " ".join(sentence(13, 900))), (4, None), (5, "")]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "two words")], "item_id int, text string")
    found = decontamination.find_leaks(spark.createDataFrame(texts, "key int, text string"), items).collect()
    assert {(r.key, r.item_id) for r in found} == {(1, 7), (2, 7)}


def test_repeated_edited_copies_of_a_test_item_are_found(spark):
    item = sentence(21, 22)
    edited = [f"new{i}" if i % 5 == 4 else w for i, w in enumerate(item)]
    texts = [(0, " ".join(item)), *((i, " ".join(edited)) for i in range(1, 7)), (7, " ".join(sentence(22, 9) + edited))]
    found = decontamination.find_leaks(spark.createDataFrame(texts, "key int, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id int, text string"))
    assert {r.key: r.end_word for r in found.collect()} == {0: 22, **dict.fromkeys(range(1, 7), 22), 7: 31}


def test_texts_that_share_a_phrase_hold_no_test_item(spark):
    texts = [(1, "nobody knows what is the matter with this old clock"), (2, "Now: what is the capital of France? Paris."), (3, "what is the capital of lovely France")]
    items = [(1, "what is the capital of france"), (2, "is the matter")]
    found = decontamination.find_leaks(spark.createDataFrame(texts, "key int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.key, r.item_id) for r in found} == {(1, 2), (2, 1), (3, 1)}


def test_a_common_phrase_makes_few_pairs(spark):
    items = [(i, 2, s) for i in range(300) for s in (0, 1000 + i)]
    passages = [(i, [0]) for i in range(300)] + [(1000 + i, [0, 1000 + i]) for i in range(300)]
    pairs = decontamination.candidate_pairs(spark.createDataFrame(passages, "passage int, seeds array<long>"), spark.createDataFrame(items, "item_id int, needed int, seed long"))
    assert {tuple(r) for r in pairs.collect()} == {(1000 + i, i) for i in range(300)}


def test_edited_items_are_found_as_by_brute_force(spark):
    draw = random.Random(31)
    items = [(i, " ".join(sentence(500 + i % 35, draw.choice([3, 6, 9, 20, 45])))) for i in range(60)]
    texts = []
    for key in range(150):
        own = items[key % 60][1].split()
        changed = [draw.choice(["", "odd", "two new"]) if draw.random() < key % 4 / 12 else w for w in own]
        texts.append((key, " ".join([*sentence(900 + key, 30), *changed, *sentence(2000 + key, 30)])))
    found = decontamination.find_leaks(spark.createDataFrame(texts, "key int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    number = {w: i for i, w in enumerate({w for _, t in [*items, *texts] for w in t.split()})}
    split = lambda rows: [(i, np.array([number[w] for w in t.split()])) for i, t in rows]
    expected = set()
    for key, text in split(texts):
        for item_id, item in split(items):
            similarity, words, _ = decontamination.align(text, item)
            if similarity >= 0.5 and words >= min(8, len(item)):
                expected.add((key, item_id))
    pairs = {(r.key, r.item_id) for r in found.collect()}
    assert pairs <= expected and len(pairs) >= 0.97 * len(expected) > 100


def test_toxic_texts_are_told_from_clean_ones(spark):
    # "grimble" and "snorf" stand for abuse in these invented texts
    say = lambda i: " ".join(sentence(i, 60) + (["Grimble,"] if i % 4 == 0 else []) + (["snorf"] if i % 8 == 0 else []))
    docs = spark.createDataFrame([*((i, say(i)) for i in range(600)), (None, None)], "doc_id int, text string")
    labels = spark.createDataFrame([*((i, i % 2, int(i % 4 == 0)) for i in range(300)), (301, None, 1), (None, 1, 1)], "doc_id int, quality int, toxic int")
    chain = toxicity.train_chain(docs, toxicity.labelled_categories(labels), toxicity.CATEGORIES)
    scored = docs.select("doc_id", toxicity.probabilities("text", chain)[1].alias("p")).where("doc_id >= 302").collect()
    assert sum((r.p >= 0.5) == (r.doc_id % 4 == 0) for r in scored) >= 0.97 * len(scored)
