"""A convolutional classifier of toxic texts.

A word's embedding is the sum of two hashed vectors, one for the whole word and one for its first letters, so that
inflected forms share what is learned. Filters over one, two and three neighbouring words slide over the whole text;
the strongest response of each filter goes into a logistic output. Embeddings start from how much more often a word
occurs in toxic than in other training texts. The threshold is calibrated for each language, which is told from the
text's function words.

Labels, languages and sources of documents are never inputs. Null and empty texts, and texts without letters, get the
score of a text in which no filter responds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import FOLDED, blocks, hash_runs, split_words

BUCKETS = 1 << 16
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PREFIX_BYTES = 5
#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 2_000

FUNCTION_WORDS = {
    "en": "the of and to in is that it was for",
    "de": "der die und den das von mit ist auf nicht",
    "fr": "le la les et des dans du une est pour",
    "es": "el los las y que en del una por con",
}

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words and of their beginnings, and the first word of each text."""
    words = split_words(data, offsets, fold_case=True, between=_BETWEEN)
    begins = hash_runs(data, words.start, np.minimum(words.end, words.start + PREFIX_BYTES), FOLDED)
    low = np.uint64(BUCKETS // 2 - 1)
    return (words.hash & low).astype(np.int32), (begins & low).astype(np.int32) + BUCKETS // 2, words.first


def _language_table() -> np.ndarray:
    table = np.zeros(BUCKETS // 2, dtype=np.int64)
    for number, words in enumerate(FUNCTION_WORDS.values(), 1):
        for word in words.split():
            data = np.frombuffer(word.encode(), dtype=np.uint8)
            table[word_buckets(data, np.array([0, len(data)]))[0]] = number
    return table


def languages(words: np.ndarray, first: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Number of the language whose function words are most frequent in each text; 0 if there are none."""
    n, kinds = len(first) - 1, len(FUNCTION_WORDS) + 1
    found = np.bincount(np.repeat(np.arange(n), np.diff(first)) * kinds + table[words], minlength=n * kinds).reshape(n, kinds)
    found[:, 0] = 0
    return np.argmax(found, axis=1)


@dataclass
class Classifier:
    embedding: np.ndarray  # bucket x size
    filters: list[np.ndarray]  # per width: word of the window x size x filter
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray  # per language, in log-odds

    def responses(self, words: np.ndarray, begins: np.ndarray, first: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Strongest response of each filter in each text; a window may reach beyond the end, where nothing responds."""
        n = len(first) - 1
        out = np.zeros((n, len(WIDTHS) * FILTERS), dtype=np.float32)
        full = np.flatnonzero(np.diff(first))
        if not len(full):
            return out
        last = np.repeat(first[1:], np.diff(first))
        for k, own in enumerate(tables):
            total = own[0][words] + own[0][begins]
            for ahead in range(1, len(own)):
                inside = np.flatnonzero(np.arange(len(words)) + ahead < last)
                total[inside] += own[ahead][words[inside + ahead]] + own[ahead][begins[inside + ahead]]
            out[full, k * FILTERS : (k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(total, first[full]), 0)
        return out

    def log_odds(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text before calibration, and its language."""
        tables = [[self.embedding @ part for part in own] for own in self.filters]
        names, odds, spoken = _language_table(), [np.zeros(0)], [np.zeros(0, np.int64)]
        for _, data, offsets in blocks(texts):
            words, begins, first = word_buckets(data, offsets)
            odds.append(self.responses(words, begins, first, tables) @ self.weights + self.bias)
            spoken.append(languages(words, first, names))
        return np.concatenate(odds), np.concatenate(spoken)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability-like score of each text; 0.5 is the threshold of its language."""
        odds, spoken = self.log_odds(texts)
        return 1 / (1 + np.exp(-np.clip(odds - self.thresholds[spoken], -30, 30)))


def fit(texts: list[str], labels: list[int], epochs: int = 3, rate: float = 0.05, seed: int = 7) -> Classifier:
    """Train on three quarters of the texts and calibrate on the others."""
    random = np.random.default_rng(seed)
    read = []
    for _, data, offsets in blocks(pa.array(texts, pa.string())):
        words, begins, first = word_buckets(data, offsets)
        read += [(words[a:b], begins[a:b]) for a, b in zip(first, first[1:], strict=False)]
    labels = np.array(labels, dtype=np.float64)
    order = random.permutation(len(read))
    learn, check = order[len(order) // 4 :], order[: len(order) // 4]

    seen = np.zeros((2, BUCKETS))
    for i in learn:
        seen[int(labels[i]), np.unique(np.concatenate(read[i]))] += 1
    share = (labels[learn].sum() + 1) / (len(learn) + 2)
    odds = np.log((seen[1] + 4 * share) / share) - np.log((seen[0] + 4 * (1 - share)) / (1 - share))
    odds[seen.sum(axis=0) < 4] = 0  # words of few texts would give away these texts' labels
    embedding = random.normal(0, 0.05, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = odds
    filters = [random.normal(0, 0.1, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS]
    for own in filters:
        own[:, 0, : FILTERS // 2] = 1.0
    weights = random.normal(0.2, 0.05, len(WIDTHS) * FILTERS)
    model = Classifier(embedding, filters, weights, -2.0, np.zeros(len(FUNCTION_WORDS) + 1))

    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in random.permutation(learn):
            words, begins = read[i]
            if not len(words):
                continue
            vectors = np.concatenate((embedding[words] + embedding[begins], np.zeros((max(WIDTHS) - 1, SIZE), np.float32)))
            best, value = [], np.zeros(len(weights))
            for k, own in enumerate(filters):
                total = sum(vectors[j : j + len(words)] @ own[j] for j in range(len(own)))
                best.append(np.argmax(total, axis=0))
                value[k * FILTERS : (k + 1) * FILTERS] = np.max(total, axis=0)
            active = value > 0
            error = 1 / (1 + np.exp(-np.clip(np.where(active, value, 0) @ weights + model.bias, -30, 30))) - labels[i]
            if abs(error) < 0.02:
                continue
            back = np.clip(error * weights * active, -1, 1)
            weights -= step * np.clip(error * np.where(active, value, 0), -1, 1)
            model.bias -= step * error
            for k, own in enumerate(filters):
                for f in range(FILTERS):
                    slope = back[k * FILTERS + f]
                    for j in range(len(own)):
                        at = best[k][f] + j
                        if slope and at < len(words):
                            change = step * slope * own[j][:, f]
                            own[j][:, f] -= step * slope * vectors[at]
                            embedding[words[at]] -= change
                            embedding[begins[at]] -= change
    calibrate(model, [texts[i] for i in check], labels[check])
    return model


def calibrate(model: Classifier, texts: list[str], labels: np.ndarray) -> None:
    """Set each language's threshold midway in the range that makes the fewest errors; few examples borrow from all."""
    odds, spoken = model.log_odds(pa.array(texts, pa.string()))

    def threshold(of: np.ndarray) -> float:
        values, truth = odds[of], labels[of]
        order = np.argsort(values)
        values, truth = values[order], truth[order]
        errors = np.concatenate(([0], np.cumsum(truth))) + np.concatenate((np.cumsum((1 - truth)[::-1])[::-1], [0]))
        cuts = np.concatenate(([values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]))
        return float(np.mean(cuts[errors == errors.min()]))

    if len(odds):
        model.thresholds[:] = threshold(np.arange(len(odds)))
    for language in range(1, len(model.thresholds)):
        of = np.flatnonzero(spoken == language)
        if 20 <= len(of) and 5 <= labels[of].sum() <= len(of) - 5:
            model.thresholds[language] = threshold(of)


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: one in five, by its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Classifier:
    """Fit on at most ``per_class`` toxic and as many other labelled documents, which are chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for x in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "toxic", "doc_id").collect()
    rows.sort(key=lambda row: row["doc_id"])
    return fit([row["text"] or "" for row in rows], [row["toxic"] for row in rows])


def with_scores(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], ["doc_id", "score"])

    docs = docs.select("doc_id", F.col("text").cast("string"))
    return docs.mapInArrow(score, f"doc_id {docs.schema[0].dataType.simpleString()}, score double")


def keep_civil(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """The documents that score below 0.5, with all their columns."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.score(batch.column(at)) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return with_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
