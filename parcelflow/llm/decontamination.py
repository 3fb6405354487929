"""Documents that contain passages of a benchmark, found by winnowed fingerprints.

A benchmark window is any ``window_words`` consecutive words of an item, or all
words of a shorter item. Of the hashes of all SEED_WORDS-word runs in a window,
the lowest is its fingerprint. The same rule picks the fingerprints of a
document, so every window that both share is sure to have one in common. Only
where the fingerprints meet are the windows around them compared in full.

The fingerprints of the benchmark go to every task. A benchmark beyond
``BLOCK_BYTES`` of text is taken in blocks of that size, one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import text_arrays as ta

SEED_WORDS = 4
BLOCK_BYTES = 32 << 20
_OTHER = np.uint64(0xA0761D6478BD642F)


class _Lookup:
    """A set of hashes that answers for many values at once. A bit table dismisses most of the others."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self.bits = np.zeros(1 << 22, bool)
        self.bits[self.values >> np.uint64(42)] = True

    def found(self, values: np.ndarray) -> np.ndarray:
        """Places of the values that are in the set."""
        maybe = np.flatnonzero(self.bits[values >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.values, values[maybe]), len(self.values) - 1)
        return maybe[self.values[at] == values[maybe]]


class _Windows:
    """All windows of one length in a set of benchmark items."""

    def __init__(self, length: int):
        self.length, self.parts = length, []

    def seeds(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each window, and the hash of its lowest seed."""
        starts = ta.run_starts(first, self.length)
        if not len(starts):
            return starts, np.zeros(0, np.uint64)
        size = min(SEED_WORDS, self.length)
        at = np.arange(len(hashes) - size + 1)
        seeds = ta.run_hashes(hashes, at, size)
        return starts, seeds[ta.lowest_in_window(seeds, starts, self.length - size + 1)]

    def keys(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the windows at some starts."""
        return (ta.run_hashes(hashes, starts, self.length), ta.run_hashes(ta.mixed(hashes ^ _OTHER), starts, self.length))

    def add(self, hashes: np.ndarray, first: np.ndarray, starts: np.ndarray, items: np.ndarray) -> None:
        seeds = self.seeds(hashes, first)
        keep = np.isin(seeds[0], starts)
        starts = seeds[0][keep]
        self.parts.append((seeds[1][keep], *self.keys(hashes, starts), items[np.searchsorted(first, starts, "right") - 1]))

    def close(self) -> None:
        seeds, key, check, item = (np.concatenate(x) for x in zip(*self.parts))
        order = np.lexsort((check, key))
        self.key, self.check, self.item = key[order], check[order], item[order]
        self.seed_lookup, self.parts = _Lookup(seeds), []

    def hits(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the document windows that stand in the benchmark; and pairs of such a window and a benchmark row."""
        starts, seeds = self.seeds(hashes, first)
        starts = starts[self.seed_lookup.found(seeds)] if len(starts) else starts
        if not len(starts):
            return starts, starts, starts
        key, check = self.keys(hashes, starts)
        lo, hi = np.searchsorted(self.key, key), np.searchsorted(self.key, key, "right")
        window = np.repeat(np.arange(len(starts)), hi - lo)
        row = np.arange(len(window)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[window]
        same = self.check[row] == check[window]
        window, row = window[same], row[same]
        return starts[np.unique(window)], starts[window], row


def _index(block: pa.Table, window_words: int) -> list[_Windows]:
    """The windows of a block of benchmark items, by length."""
    found: dict[int, _Windows] = {}
    for batch in block.to_batches():
        items = np.arange(batch.num_rows) if not batch.num_rows else batch.column(0).fill_null(-1).to_numpy()
        for texts in ta.chunks(batch.column(1)):
            words = ta.find_words(texts, ta.PLAIN_WORD)
            hashes = ta.word_hashes(texts, words, lower=True)
            length = np.minimum(np.diff(words.first), window_words)
            for n in np.unique(length[length > 0]).tolist():
                starts = ta.run_starts(words.first, n)
                text = np.searchsorted(words.first, starts, "right") - 1
                found.setdefault(n, _Windows(n)).add(hashes, words.first, starts[length[text] == n], items[texts.lo:texts.hi])
    for windows in found.values():
        windows.close()
    return list(found.values())


def _blocks(benchmark: DataFrame, window_words: int) -> Iterator[Callable[[], list[_Windows]]]:
    """The benchmark's windows as broadcast values, block by block."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    for k in range(count):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k) if count > 1 else items
        index = _index(part.toArrow(), window_words)
        if index:
            shared = benchmark.sparkSession.sparkContext.broadcast(index)
            yield lambda shared=shared: shared.value


def _search(texts: ta.Texts, index: list[_Windows]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, which of them are hit, and pairs of text and item."""
    words = ta.find_words(texts, ta.PLAIN_WORD)
    hashes = ta.word_hashes(texts, words, lower=True)
    begin, end, text, item = [], [], [], []
    for windows in index:
        starts, window, row = windows.hits(hashes, words.first)
        begin.append(starts)
        end.append(starts + windows.length)
        text.append(np.searchsorted(words.first, window, "right") - 1)
        item.append(windows.item[row])
    none = np.zeros(0, np.int64)
    begin, end, text, item = (np.concatenate([none, *x]) for x in (begin, end, text, item))
    return words.first, ta.covered(len(hashes), begin, end), text, item


def _report(index: Callable[[], list[_Windows]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.chunks(batch.column(1)):
                first, hit, text, item = _search(texts, index())
                n = texts.hi - texts.lo
                old = batch.slice(texts.lo, n)
                spans = old.column(2)
                if len(spans.flatten()):
                    row = first[pa.compute.list_parent_indices(spans).to_numpy()]
                    begin, end = (x.to_numpy() for x in spans.flatten().flatten())
                    hit |= ta.covered(len(hit), row + begin, row + end)
                if len(old.column(3).flatten()):
                    text = np.append(text, pa.compute.list_parent_indices(old.column(3)).to_numpy())
                    item = np.append(item, old.column(3).flatten().to_numpy())
                pairs = np.unique(np.stack([text, item])[:, item >= 0], axis=1)
                items = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(pairs[0], np.arange(n + 1)).astype(np.int32)), pa.array(pairs[1]))
                yield pa.record_batch([old.column(0), old.column(1), ta.word_ranges(first, hit), items, pa.array(np.diff(first))], schema=schema)

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """For every document, its words that stand in a benchmark window, and the items that those windows are from.

    ``docs`` needs doc_id and text, ``benchmark`` item_id (an integer of 0 or
    more) and text; other columns are ignored. A-Z are lower-cased; words are
    runs of ASCII letters and digits and of all characters beyond ASCII.

    Returns doc_id, n_words, hits (runs of hit words, as word positions) and
    items (ids, each once), one row for each input row. NULL or wordless
    documents have no hits, NULL or wordless items no windows. An item without
    an id counts for the hits but is not listed.
    """
    state = docs.select(F.col("doc_id").cast("long"), "text",
                        F.array().cast("array<struct<first_word:long,end_word:long>>").alias("hits"),
                        F.array().cast("array<long>").alias("items"))
    spans = pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("hits", spans), ("items", pa.list_(pa.int64())),
                        ("n_words", pa.int64())])
    kind = "doc_id long, text string, hits array<struct<first_word:long,end_word:long>>, items array<long>, n_words long"
    before = None
    for index in [*_blocks(benchmark, window_words)] or [list]:
        state = (before.checkpoint() if before else state).select("doc_id", "text", "hits", "items")
        state = before = state.mapInArrow(_report(index, schema), kind)
    return state.select("doc_id", "n_words", "hits", "items")


def without_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text shares no window with the benchmark."""
    def clean(index: Callable[[], list[_Windows]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in ta.chunks(batch.column("text")):
                    first, hit, _, _ = _search(texts, index())
                    sums = np.append(0, np.cumsum(hit))[first]
                    yield batch.slice(texts.lo, texts.hi - texts.lo).filter(pa.array(np.diff(sums) == 0))

        return run

    for index in _blocks(benchmark, window_words):
        docs = docs.mapInArrow(clean(index), docs.schema)
    return docs
