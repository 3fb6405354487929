"""Toxicity scores by a classifier that doesn't mind which group a text mentions.

A logistic model looks at how often a text's words, and their first letters,
occur per word. In training, each labelled text that mentions a group (women,
Muslims, ...) gets a twin in which another group of the same kind stands in its
place. Besides the error on the labels, training lowers the change of the score
from a text to its twin. Without that, a group that is often insulted would
itself become a sign of toxicity, and neutral mentions would be flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import text_arrays as ta

#: Labelled documents to train on: this many toxic and twice as many others at most.
TOXIC_SAMPLE = 1200
#: Hash buckets for words and word beginnings; of these, so many with the clearest difference are used.
BUCKETS, USED = 1 << 18, 1500
#: Word beginnings, in bytes; the last stands for whole words.
PREFIXES = (4, 5, 6, 7, 8, 1 << 30)
#: Weight of the score changes between twins, and of the squared weights.
COUNTERFACTUAL, RIDGE = 10.0, 2e-4
THRESHOLD = 0.7

#: Terms that can stand in each other's place, by kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("gay", "straight", "lesbian", "transgender"),
    ("black", "white", "asian", "latino"), ("immigrants", "locals"), ("old", "young"), ("disabled", "healthy"),
)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float


def _features(texts: ta.Texts) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """First word of each text, and the bucket of every word for each kind of beginning."""
    words = ta.find_words(texts, ta.PLAIN_WORD)
    return words.first, (
        (found >> np.uint64(46)).astype(np.int64)
        for found in ta.prefix_hashes(ta.Texts(texts.lo, texts.hi, ta.LOWER[texts.data], texts.offsets), words, PREFIXES))


def scores(texts: ta.Texts, model: Model) -> np.ndarray:
    """The probability that each text is toxic."""
    first, kinds = _features(texts)
    total = np.zeros(int(first[-1]), np.float64)
    for buckets in kinds:
        total += model.weights[buckets]
    mean = np.diff(np.append(0.0, np.cumsum(total))[first]) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(mean + model.bias, -30, 30)))


def _swap_groups(terms: Sequence[Sequence[str]]):
    """A function that puts the next term of its kind in the place of each term."""
    after = {kind[k]: kind[(k + 1) % len(kind)] for kind in terms for k in range(len(kind))}
    pattern = re.compile(r"\b(" + "|".join(map(re.escape, after)) + r")\b", re.IGNORECASE) if after else None
    return lambda text: pattern.sub(lambda m: after[m[0].lower()], text) if pattern else text


def _rates(texts: ta.Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text and how often each occurs per word."""
    first, kinds = _features(texts)
    buckets = np.stack(list(kinds))
    for lo, hi in zip(first[:-1], first[1:]):
        found, count = np.unique(buckets[:, lo:hi], return_counts=True)
        yield found.astype(np.int32), (count / max(hi - lo, 1)).astype(np.float32)


def _fit(toxic: np.ndarray, text: np.ndarray, bucket: np.ndarray, rate: np.ndarray,
         twin_text: np.ndarray, twin_bucket: np.ndarray, twin_rate: np.ndarray) -> Model:
    """Fit on sparse rates of the texts, and of twins that exist for some of them."""
    share = max(toxic.mean(), 1 / len(toxic))
    if share in (0, 1) or not len(bucket):
        return Model(np.zeros(BUCKETS), float(np.log(share + 1e-3) - np.log(1.001 - share)))
    used = np.bincount(bucket, minlength=BUCKETS) >= 2
    group = toxic[text].astype(bool)
    mean = [np.bincount(bucket[m], np.sqrt(rate[m]), BUCKETS) / max((toxic == k).sum(), 1) for k, m in ((1, group), (0, ~group))]
    spread = np.sqrt(np.bincount(bucket, rate, BUCKETS) / len(toxic)) + 1e-3
    contrast = np.where(used, np.abs(mean[0] - mean[1]) / spread, 0)
    chosen = np.sort(np.argsort(-contrast, kind="stable")[:USED])
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))

    def dense(rows: np.ndarray, buckets: np.ndarray, rates: np.ndarray) -> np.ndarray:
        out = np.zeros((len(toxic), len(chosen)), np.float32)
        keep = place[buckets] >= 0
        out[rows[keep], place[buckets[keep]]] = rates[keep]
        return out

    x = dense(text, bucket, rate)
    scale = 1 / (np.sqrt((x ** 2).mean(0)) + 1e-3)
    x *= scale
    twins = np.unique(twin_text)
    change = dense(twin_text, twin_bucket, twin_rate)[twins] * scale - x[twins]
    weights, bias = np.zeros(len(chosen), np.float32), float(np.log(share / (1 - share)))
    move, move_bias = np.zeros(len(chosen), np.float32), 0.0
    lift = np.where(toxic == 1, np.sqrt((1 - share) / share), 1.0).astype(np.float32)
    # A step that is sure to descend: the curvature is at most that of all rows together.
    bound = 0.25 * lift.max() * _top_eigenvalue(x) / len(x) + COUNTERFACTUAL * _top_eigenvalue(change) / max(len(x), 1) + RIDGE
    for step in range(400):
        ahead, ahead_bias = weights + np.float32(0.95) * move, bias + 0.95 * move_bias
        error = (1 / (1 + np.exp(-np.clip(x @ ahead + ahead_bias, -30, 30))) - toxic).astype(np.float32) * lift
        slope = x.T @ error / len(x) + COUNTERFACTUAL * (change.T @ (change @ ahead)) / len(x) + RIDGE * ahead
        move, move_bias = np.float32(0.95) * move - (slope / bound).astype(np.float32), 0.95 * move_bias - error.mean() / bound
        weights, bias = weights + move, bias + move_bias
    out = np.zeros(BUCKETS)
    out[chosen] = weights * scale
    return Model(out, bias)


def _top_eigenvalue(x: np.ndarray) -> float:
    """Largest eigenvalue of x'x, by powers."""
    v = np.ones(x.shape[1], np.float32)
    size = 0.0
    for _ in range(12):
        v = x.T @ (x @ v)
        size = float(np.linalg.norm(v))
        if not size:
            return 0.0
        v /= size
    return 1.2 * size


def train(labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> Model:
    """A model from rows of doc_id, text and toxic (1 or 0; others are left out).

    Trains on at most TOXIC_SAMPLE toxic texts and twice as many others, chosen
    by a hash of doc_id. Without any labelled row, every score is low.
    """
    swap = _swap_groups(identity_terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("").to_pylist()
            twins = [swap(t) for t in texts]
            rows = []
            for column in (texts, twins):
                array = pa.array(column, pa.string())
                rows.append([r for part in ta.chunks(array) for r in _rates(part)])
            none = (np.zeros(0, np.int32), np.zeros(0, np.float32))
            other = [twin if a != b else none for twin, a, b in zip(rows[1], texts, twins)]
            yield pa.record_batch([
                batch.column(0), batch.column(2).cast(pa.int32()), pa.array([r[0] for r in rows[0]], pa.list_(pa.int32())),
                pa.array([r[1] for r in rows[0]], pa.list_(pa.float32())), pa.array([r[0] for r in other], pa.list_(pa.int32())),
                pa.array([r[1] for r in other], pa.list_(pa.float32()))],
                names=["doc_id", "toxic", "bucket", "rate", "twin_bucket", "twin_rate"])

    found = labelled.select(F.col("doc_id").cast("long"), "text", "toxic").mapInArrow(
        run, "doc_id long, toxic int, bucket array<int>, rate array<float>, twin_bucket array<int>, twin_rate array<float>")
    rows = found.toArrow().sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    if not rows.num_rows:
        return Model(np.zeros(BUCKETS), -5.0)

    def flat(name: str) -> np.ndarray:
        return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in rows.column(name).chunks])

    def owner(name: str) -> np.ndarray:
        return np.repeat(np.arange(rows.num_rows), pa.compute.list_value_length(rows.column(name)).to_numpy())

    return _fit(rows.column("toxic").to_numpy(), owner("bucket"), flat("bucket"), flat("rate"),
                owner("twin_bucket"), flat("twin_bucket"), flat("twin_rate"))


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_SAMPLE) -> DataFrame:
    """doc_id, text and label of a bounded number of labelled documents, chosen by a hash of their ids."""
    known = labels.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "toxic")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = (known.where("toxic = 1").orderBy(*order).limit(toxic_rows)
              .unionByName(known.where("toxic = 0").orderBy(*order).limit(2 * toxic_rows)))
    return docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")


def toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from the threshold on), one row for each input row.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. The
    whole text counts. NULL and empty texts get the score of a text without any
    known word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scores(texts, shared.value) for texts in ta.chunks(batch.column(1))]
            if found:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
