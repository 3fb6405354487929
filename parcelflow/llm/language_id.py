"""Language of a text by error-correcting output codes.

Every language has a codeword, a row of bits chosen far from all others. One
linear classifier for each bit predicts it from the text's letter pairs and
triples. The language whose codeword loses least against the predictions wins;
a few wrong bits don't change the winner. Bits that their classifier predicts
well weigh more. A text whose two best languages lose nearly the same is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelflow.llm import text_arrays as ta

#: Labelled documents to train on, at most: of each language, and of all together. Every language has one at least.
SAMPLE, WHOLE_SAMPLE = 600, 30_000
#: Hash buckets for pairs and triples of bytes.
BUCKETS = 2048
RIDGE = 1e-3
#: Lead of the best language over the next, as a probability, below which a text is ambiguous.
CLEAR_LEAD = 0.2
UNKNOWN = "und"

#: Lower-case letters and bytes beyond ASCII; everything else counts as a gap.
_LETTERS = np.where(ta.PLAIN_WORD, ta.LOWER, 0x20).astype(np.uint32)
_LETTERS[0x30:0x3A] = 0x20
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


class Coder(NamedTuple):
    """languages, their codewords (1 or -1), a weight column for each bit, and how far each bit can be trusted."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def profiles(texts: ta.Texts) -> np.ndarray:
    """A row for each text: the square roots of its shares of letter pairs and triples, and a constant."""
    n = texts.hi - texts.lo
    out = np.zeros((n, BUCKETS + 1), np.float32)
    out[:, -1] = 1
    codes = _LETTERS[texts.data]
    text = np.repeat(np.arange(n), np.diff(texts.offsets))
    if len(codes) > 2:
        pair = codes[:-1] << np.uint32(8) | codes[1:]
        triple = pair[:-1] << np.uint32(8) | codes[2:]
        counts = np.zeros(n * BUCKETS, np.int64)
        for gram, size, half in ((pair, 2, 0), (triple, 3, BUCKETS // 2)):
            gap = (gram == 0x2020) | (gram == 0x202020)
            use = (text[:len(gram)] == text[size - 1:]) & ~gap
            bucket = (gram * np.uint32(0x9E3779B1) >> np.uint32(22)).astype(np.int64) + half
            counts += np.bincount((text[:len(gram)] * BUCKETS + bucket)[use], minlength=n * BUCKETS)
        counts = counts.reshape(n, BUCKETS)
        out[:, :-1] = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))
    return out


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """n rows of 1 and -1 that differ in many places; each column has both."""
    bits = max(7, int(np.ceil(10 * np.log2(max(n, 2)))))
    rng = np.random.default_rng(seed)
    best, width = None, -1
    for _ in range(300 if n <= 50 else 10):
        ranks = rng.random((n, bits)).argsort(0)
        codes = np.where(ranks < (n + rng.integers(0, 2, bits)) // 2, 1, -1) * rng.choice([-1, 1], bits)
        apart = (bits - codes @ codes.T) // 2 + np.eye(n, dtype=int) * bits
        if apart.min() > width:
            best, width = codes, apart.min()
    return best


def fit(x: np.ndarray, language: np.ndarray) -> Coder:
    """A classifier for each bit, by least squares on the profiles of labelled texts."""
    languages, row = np.unique(language, return_inverse=True)
    codes = codewords(len(languages))
    # Each language counts the same, however many texts it has.
    share = (1 / np.bincount(row))[row][:, None].astype(np.float32)
    square = (x * share).T @ x + RIDGE * len(languages) * np.eye(x.shape[1], dtype=np.float32)
    weights = np.linalg.solve(square.astype(float), (x * share).T @ codes[row].astype(np.float32))
    right = ((x @ weights * codes[row] > 0) * share).sum(0) / len(languages)
    return Coder(languages.tolist(), codes, weights.astype(np.float32), np.maximum(2 * right - 1, 0.01))


def decode(x: np.ndarray, coder: Coder) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the language of each profile, its probability, and whether the next one is close."""
    bits = np.clip(x @ coder.weights, -1, 1)
    loss = (coder.trust * (1 - bits[:, None, :] * coder.codes) ** 2).sum(2) / coder.trust.sum()
    chance = np.exp(-4 * (loss - loss.min(1, keepdims=True)))
    chance /= chance.sum(1, keepdims=True)
    best = chance.argmax(1)
    rest = chance.copy()
    rest[np.arange(len(x)), best] = 0
    top = chance[np.arange(len(x)), best]
    return best, top, top - rest.max(1) < CLEAR_LEAD


def _has_letter(texts: ta.Texts) -> np.ndarray:
    found = np.diff(np.append(0, np.cumsum(_ASCII_LETTER[texts.data]))[texts.offsets]) > 0
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode()))
    return found


def train(labelled: DataFrame) -> Coder | None:
    """Fit on rows of doc_id, text and lang; None without any.

    Trains on at most SAMPLE texts of each language, chosen by a hash of
    doc_id; on fewer where there are so many languages that they would be more
    than WHOLE_SAMPLE. Rows without a text or a language are left out.
    """
    known = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "lang")
    counts = known.groupBy("lang").count()
    n = counts.count()
    each = max(1, min(SAMPLE, WHOLE_SAMPLE // max(n, 1)))
    # Only a few times as many rows as are wanted are ranked, so a frequent language does not fill a task.
    near_first = F.xxhash64("doc_id") < F.lit(-2.0**63) + F.lit(2.0**64) * 4 * (each + 10) / F.col("count")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # A small table is sent to the rows; otherwise those of a frequent language would first meet in one task.
    sample = (known.join(F.broadcast(counts) if n <= WHOLE_SAMPLE else counts, "lang").where(near_first).withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= each).select("doc_id", "lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.chunks(batch.column(2), rows=500):
                x = profiles(texts)
                yield pa.record_batch([batch.column(k).slice(texts.lo, texts.hi - texts.lo) for k in (0, 1)]
                                      + [pa.array(list(x), pa.list_(pa.float32()))], names=["doc_id", "lang", "profile"])

    texts = labelled.where("text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "lang", "text").mapInArrow(
        run, "doc_id long, lang string, profile array<float>").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    if not found.num_rows:
        return None
    x = np.concatenate([c.flatten().to_numpy() for c in found.column("profile").chunks]).reshape(found.num_rows, -1)
    return fit(x, np.array(found.column("lang").to_pylist(), dtype=object))


def languages(docs: DataFrame, coder: Coder | None) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and ambiguous, one row for each input row.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. The
    whole text counts. A NULL text or one without any letter is UNKNOWN with
    score 0, and so is every text if there is no coder.
    """
    shared = docs.sparkSession.sparkContext.broadcast(coder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.chunks(batch.column(1), rows=500):
                n, known = texts.hi - texts.lo, shared.value
                found = _has_letter(texts) if known else np.zeros(n, bool)
                names, score, close = np.full(n, UNKNOWN, object), np.zeros(n), np.zeros(n, bool)
                if known:
                    best, top, near = decode(profiles(texts), known)
                    names = np.where(found, np.array(known.languages, object)[best], UNKNOWN)
                    score, close = np.where(found, top, 0.0), near & found
                yield pa.record_batch([batch.column(0).slice(texts.lo, n), pa.array(names, pa.string()), pa.array(score, pa.float64()),
                                       pa.array(close)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, ambiguous boolean")
