"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other, and each model also sees the probabilities of the
categories before it. In training, those come from models that haven't seen the document (out of fold), so
a later model learns how far an earlier one can be trusted on new texts. Each model weighs the words whose
share of documents differs most between the two classes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwise.config import ensure_on_workers
from kartwise.llm.words import MARKS_TOO, batch_words, row_chunks, text_buffers

# Labelled documents that the models are fitted on, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 20_000
# Words that a model weighs, and how many standard errors a word's shares must differ.
MOST_WORDS, LEAST_Z = 512, 5.0
FOLDS, RIDGE = 3, 1.0
# Training texts that are turned into numbers at once.
BLOCK = 1024

_UPPER = np.array([chr(b).isupper() and b < 128 for b in range(256)])
_MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Link:
    """One category's model: sorted word hashes with their weights, and the weights of everything else."""

    words: np.ndarray
    weights: np.ndarray
    others: np.ndarray

    def score(self, present: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.clip(present @ self.weights + others @ self.others, -30, 30)


def letter_shares(column: pa.Array) -> np.ndarray:
    """For each text a constant 1 and the shares of capitals and of marks among its bytes."""
    data, offsets = text_buffers(column)
    out = np.ones((len(column), 3))
    for first, last in row_chunks(offsets):
        edges = offsets[first : last + 1] - offsets[first]
        raw = data[offsets[first] : offsets[last]]
        size = np.maximum(np.diff(edges), 1)
        for i, kind in ((1, _UPPER), (2, _MARK)):
            total = np.concatenate([[0], np.cumsum(kind[raw])])
            out[first:last, i] = np.diff(total[edges]) / size
    return out


def _blocks(n: int, size: int = BLOCK) -> Iterator[slice]:
    return (slice(i, min(i + size, n)) for i in range(0, n, size))


def _fit(present: np.ndarray, others: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps on 0/1 columns and ``others``, whose weights are hardly shrunk.

    Rows are made into numbers a block at a time, so that the driver never holds them all as such.
    """
    free = others.shape[1]
    w = np.zeros(present.shape[1] + free)
    shrink = np.full(len(w), RIDGE)
    shrink[-free:] = 1e-3
    for _ in range(12):
        curve, slope = np.diag(shrink), -shrink * w
        for rows in _blocks(len(y)):
            x = np.hstack([present[rows], others[rows]])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            curve += (x * (p * (1 - p))[:, None]).T @ x
            slope += x.T @ (y[rows] - p)
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


class Sample:
    """Training texts as distinct word numbers; text i has the next ``sizes[i]`` of the ``words``."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.texts = len(sizes)
        self.row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.vocabulary = np.unique(words)
        self.word = np.empty(len(words), np.int32)
        for part in _blocks(len(words), 1 << 18):
            self.word[part] = np.searchsorted(self.vocabulary, words[part])

    def count(self, rows: np.ndarray) -> np.ndarray:
        """How many of the marked texts have each word."""
        total = np.zeros(len(self.vocabulary), np.int64)
        for part in _blocks(len(self.word), 1 << 18):
            found = np.bincount(self.word[part][rows[self.row[part]]])
            total[: len(found)] += found
        return total

    def link(self, y: np.ndarray, train: np.ndarray, others: np.ndarray) -> Link:
        """Fit one category on the rows that ``train`` marks."""
        yes, no = train & (y == 1), train & (y == 0)
        n1, n0 = max(yes.sum(), 1), max(no.sum(), 1)
        a, b = self.count(yes), self.count(no)
        share = (a + b) / (n1 + n0)
        z = np.abs(a / n1 - b / n0) / np.sqrt(np.maximum(share * (1 - share) * (1 / n1 + 1 / n0), 1e-12))
        best = np.sort(np.argsort(-z, kind="stable")[:MOST_WORDS])
        best = best[z[best] >= LEAST_Z]
        w = _fit(self.present(best)[train], others[train], y[train])
        return Link(self.vocabulary[best], w[: len(best)], w[len(best) :])

    def present(self, best: np.ndarray) -> np.ndarray:
        place = np.full(len(self.vocabulary), -1, np.int32)
        place[best] = np.arange(len(best))
        out = np.zeros((self.texts, len(best)), bool)
        for part in _blocks(len(self.word), 1 << 18):
            column = place[self.word[part]]
            out[self.row[part][column >= 0], column[column >= 0]] = True
        return out

    def score(self, link: Link, others: np.ndarray) -> np.ndarray:
        present = self.present(np.searchsorted(self.vocabulary, link.words))
        return np.concatenate([np.zeros(0), *(link.score(present[rows], others[rows]) for rows in _blocks(self.texts))])


def fit_chain(words: np.ndarray, sizes: np.ndarray, others: np.ndarray, labels: np.ndarray) -> list[Link]:
    """A model for each column of ``labels``; text i has the next ``sizes[i]`` distinct hashes of ``words``.

    Texts with the same words are in one fold, so that no model is asked about a copy of what it has seen.
    """
    sample, chain = Sample(words, sizes), []
    ends = np.cumsum(sizes)
    fold = np.array([int(words[e - n : e].sum(dtype=np.uint64)) % FOLDS for e, n in zip(ends, sizes)], int)
    everything = np.ones(len(others), bool)
    for y in labels.T:
        chain.append(sample.link(y, everything, others))
        unseen = np.zeros(len(y))
        for k in range(FOLDS):
            unseen[fold == k] = sample.score(sample.link(y, fold != k, others), others)[fold == k]
        others = np.hstack([others, 1 / (1 + np.exp(-unseen[:, None]))])
    return chain


def distinct_words(column: pa.Array) -> list[np.ndarray]:
    return [np.unique(w.hashes[a:b]) for w in batch_words(column, lower=True, between=MARKS_TOO) for a, b in zip(w.bounds, w.bounds[1:])]


def chain_probabilities(column: pa.Array, chain: Sequence[Link]) -> np.ndarray:
    """A row for each text with a probability for each category."""
    every = np.unique(np.concatenate([*(link.words for link in chain), np.zeros(0, np.uint64)]))
    present = np.zeros((len(column), len(every) + 1), bool)
    for w in batch_words(column, lower=True, between=MARKS_TOO):
        place = np.searchsorted(every, w.hashes)
        there = np.flatnonzero(np.append(every, np.uint64(0))[place] == w.hashes)
        present[w.first + np.searchsorted(w.bounds, there, "right") - 1, place[there]] = True
    others = letter_shares(column)
    for link in chain:
        others = np.hstack([others, 1 / (1 + np.exp(-link.score(present[:, np.searchsorted(every, link.words)], others)))[:, None]])
    return others[:, 3:]


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = TRAINING_DOCUMENTS) -> list[Link]:
    """Fit the chain on up to ``most`` labelled documents.

    ``labels`` has doc_id and a 0/1 column for each category; rows with a null in one of them are left out, and of
    repeated ids one row counts. Without labelled documents, every text gets the probability one half.
    """
    ensure_on_workers(docs.sparkSession)
    chosen = labels.select("doc_id", *categories).where(" AND ".join(f"`{c}` IS NOT NULL" for c in ("doc_id", *categories)))
    chosen = chosen.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([w.tobytes() for w in distinct_words(texts)], pa.binary())

    @F.arrow_udf("array<double>")
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array(list(letter_shares(texts)), pa.list_(pa.float64()))

    texts = docs.select("doc_id", "text").join(chosen, "doc_id")
    return fit_chain(*_training_rows(texts.select("doc_id", F.array(*categories).alias("labels"), words("text").alias("words"), shares("text").alias("shares")).toArrow(), len(categories)))


def _training_rows(rows: pa.Table, categories: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``fit_chain`` takes, in the order of doc_id; the table may go then."""
    order = pc.sort_indices(rows["doc_id"]).to_pylist()
    found = [np.frombuffer(rows["words"][i].as_buffer(), np.uint64) for i in order]
    sizes = np.array([len(w) for w in found], np.int64)
    several = lambda column, width: np.array([rows[column][i].as_py() for i in order], float).reshape(-1, width)
    return np.concatenate([*found, np.zeros(0, np.uint64)]), sizes, several("shares", 3), several("labels", categories)


def probabilities(text: str | Column, chain: Sequence[Link]) -> Column:
    """An array with a probability for each category of the chain; null texts count as empty."""

    @F.arrow_udf("array<double>")
    def chained(texts: pa.Array) -> pa.Array:
        return pa.array(list(chain_probabilities(texts, chain)), pa.list_(pa.float64()))

    return chained(text)


CATEGORIES = ("low_quality", "toxic")


def labelled_categories(labels: DataFrame) -> DataFrame:
    """The labels as categories in chain order: junk text first, which helps to tell abuse from noise."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its category probabilities and whether it counts as toxic."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    chain = train_chain(docs, labelled_categories(spark.read.parquet(f"{source_dir}/labels.parquet")), CATEGORIES)
    scored = docs.select("doc_id", probabilities("text", chain).alias("p"))
    return scored.select("doc_id", F.col("p")[0].alias("p_low_quality"), F.col("p")[1].alias("p_toxic"), (F.col("p")[1] >= 0.5).alias("toxic"))
