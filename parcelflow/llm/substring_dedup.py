"""Removal of passages that a document shares with an earlier one.

Seed and extend: a passage of at least ``min_words`` words is found by an
anchor, the run of SEED_WORDS words with the lowest hash in it. Every window
of ``min_words`` words has exactly one anchor, chosen by its content alone, so
equal windows of two documents have equal anchors. Neighbouring windows with
the same anchor form its context, the furthest stretch to which a match on it
can extend to both sides.

1. Each document lists its anchors with a hash of their context.
2. Anchors meet in a shuffle. Documents with a context that an earlier
   document has are matched on its whole length. Where an anchor stands in
   several contexts, one document of each context goes on to step 3.
3. Those compare their single windows, which extends a match to the very word
   where it ends.
4. Matches that touch or overlap join into maximal repeats, which are cut.

Copies of a context are reduced to one within each task before the shuffle,
and an anchor with many contexts is dealt by context instead, so no passage,
however frequent, gathers in one task, and no pairs of documents are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import text_arrays as ta
from parcelflow.llm.work_tables import saved

SEED_WORDS = 5
#: Anchors that a task holds before it reduces and hands them on.
HELD_ANCHORS = 2_000_000
#: From this many contexts in one task on, an anchor is dealt by context.
FREQUENT_CONTEXTS = 64
ANCHOR, MATCHED, OPEN = 0, 1, 2

_ANCHORS = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc_id", pa.int64()), ("state", pa.int8())])
_MATCHES = pa.schema([("doc_id", pa.int64()), ("context", pa.int64()), ("state", pa.int8())])
_WINDOWS = pa.schema([("anchor", pa.int64()), ("window", pa.int64()), ("doc_id", pa.int64())])


class _Contexts:
    """The windows of some texts, grouped by anchor.

    Window i starts at word ``starts[i]``; its group ``group[i]`` has the
    anchor hash ``anchor`` and the context hash ``context``.
    """

    def __init__(self, texts: ta.Texts, min_words: int):
        self.words = ta.find_words(texts, ta.SPACED_WORD)
        hashes = ta.word_hashes(texts, self.words)
        self.starts = ta.run_starts(self.words.first, min_words)
        self.hashes, self.min_words = hashes, min_words
        if not len(self.starts):
            self.anchor = self.context = self.group = self.text = np.zeros(0, np.int64)
            return
        seeds = np.zeros(len(hashes), np.uint64)
        at = np.arange(len(hashes) - SEED_WORDS + 1)
        seeds[at] = ta.run_hashes(hashes, at, SEED_WORDS)
        best = ta.lowest_in_window(seeds, self.starts, min_words - SEED_WORDS + 1)
        text = np.searchsorted(self.words.first, self.starts, "right") - 1
        new = np.ones(len(best), bool)
        new[1:] = (best[1:] != best[:-1]) | (text[1:] != text[:-1])
        self.group = np.cumsum(new) - 1
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(best)) - 1
        self.text = text[begin]
        self.anchor = seeds[best[begin]].view(np.int64)
        whole = ta.segment_hashes(hashes, self.starts[begin], self.starts[end] + min_words)
        shape = (best[begin] - self.starts[begin]) * min_words + (end - begin)
        self.context = ta.mixed(whole + shape.astype(np.uint64)).view(np.int64)

    def windows(self, chosen: np.ndarray) -> np.ndarray:
        """Hashes of the chosen windows."""
        return ta.run_hashes(self.hashes, self.starts[chosen], self.min_words).view(np.int64)


def _first_documents(anchor: np.ndarray, context: np.ndarray, doc: np.ndarray, state: np.ndarray):
    """Rows sorted by anchor, context and document, each once, with the first document of their context."""
    order = np.lexsort((-state, doc, context, anchor))
    anchor, context, doc, state = anchor[order], context[order], doc[order], state[order]
    once = ta.changes(anchor, context, doc)
    anchor, context, doc, state = anchor[once], context[once], doc[once], state[once]
    new = ta.changes(anchor, context)
    return anchor, context, doc, state, new


def _list_anchors(min_words: int):
    def reduced(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        anchor, context, doc = (np.concatenate(x) for x in zip(*parts))
        anchor, context, doc, _, new = _first_documents(anchor, context, doc, np.zeros(len(doc), np.int8))
        state = np.where(new, ANCHOR, MATCHED).astype(np.int8)
        begin = np.flatnonzero(ta.changes(anchor))
        contexts = np.add.reduceat(new.astype(np.int64), begin) if len(begin) else begin
        frequent = np.repeat(contexts >= FREQUENT_CONTEXTS, np.diff(np.append(begin, len(anchor))))
        # One row under the anchor itself tells the other tasks that it has several contexts.
        notice = begin[contexts >= FREQUENT_CONTEXTS]
        state[frequent & new] = OPEN
        key = np.where(frequent | ~new, context, anchor)
        columns = (np.append(key, anchor[notice]), np.append(context, context[notice]), np.append(doc, doc[notice]),
                   np.append(state, np.full(len(notice), OPEN, np.int8)))
        for lo in range(0, len(columns[0]), 100_000):
            yield pa.record_batch([pa.array(c[lo:lo + 100_000]) for c in columns], schema=_ANCHORS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in ta.chunks(batch.column(1)):
                found = _Contexts(texts, min_words)
                if len(found.anchor):
                    parts.append((found.anchor, found.context, ids[texts.lo:texts.hi][found.text].astype(np.int64)))
                    held += len(found.anchor)
                if held >= HELD_ANCHORS:
                    yield from reduced(parts)
                    parts, held = [], 0
        if parts:
            yield from reduced(parts)

    return run


def _match_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the anchors dealt to one task, the contexts that an earlier document has, and those to look into."""
    rows = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
    if not rows:
        return
    anchor, context, doc, state = (np.concatenate(x) for x in zip(*rows))
    done = state == MATCHED
    yield pa.record_batch([doc[done], context[done], state[done]], schema=_MATCHES)
    anchor, context, doc, state, new = _first_documents(anchor[~done], context[~done], doc[~done], state[~done])
    if not len(anchor):
        return
    begin = np.flatnonzero(ta.changes(anchor))
    several = (np.add.reduceat(new.astype(np.int64), begin) > 1) | (np.maximum.reduceat(state, begin) == OPEN)
    several = np.repeat(several, np.diff(np.append(begin, len(anchor))))
    keep = ~new | several
    verdict = np.where(new, OPEN, MATCHED).astype(np.int8)
    yield pa.record_batch([doc[keep], context[keep], verdict[keep]], schema=_MATCHES)


def _lists(column: pa.Array, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """Values of the lists of rows lo to hi, and the row of each."""
    part = column.slice(lo, hi - lo)
    return (part.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
            pa.compute.list_parent_indices(part).to_numpy().astype(np.int64))


def _listed(text: np.ndarray, value: np.ndarray, list_text: np.ndarray, list_value: np.ndarray) -> np.ndarray:
    """Which (text, value) pairs are among the listed ones."""
    wanted = np.sort(ta.mixed(list_value.view(np.uint64) + list_text.astype(np.uint64)))
    if not len(wanted):
        return np.zeros(len(value), bool)
    have = ta.mixed(value.view(np.uint64) + text.astype(np.uint64))
    return wanted[np.minimum(np.searchsorted(wanted, have), len(wanted) - 1)] == have


def _single_windows(min_words: int):
    """The windows of the contexts listed with each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in ta.chunks(batch.column(1)):
                found = _Contexts(texts, min_words)
                values, rows = _lists(batch.column(2), texts.lo, texts.hi)
                wanted = _listed(found.text, found.context, rows, values)
                chosen = np.flatnonzero(wanted[found.group]) if len(found.group) else found.group
                group = found.group[chosen]
                yield pa.record_batch([found.anchor[group], found.windows(chosen),
                                       ids[texts.lo:texts.hi][found.text[group]].astype(np.int64)], schema=_WINDOWS)

    return run


def _cut(min_words: int, schema: pa.Schema):
    """Cut the listed contexts and windows out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in ta.chunks(batch.column(1)):
                found = _Contexts(texts, min_words)
                words, n = found.words, len(found.words.starts)
                gone = np.zeros(n, bool)
                if len(found.starts):
                    values, rows = _lists(batch.column(2), texts.lo, texts.hi)
                    hit = _listed(found.text, found.context, rows, values)[found.group]
                    values, rows = _lists(batch.column(3), texts.lo, texts.hi)
                    if len(values):
                        rest = np.flatnonzero(~hit)
                        hit[rest] = _listed(found.text[found.group[rest]], found.windows(rest), rows, values)
                    gone = ta.covered(n, found.starts[hit], found.starts[hit] + min_words)
                counts = np.diff(words.first)
                removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
                yield pa.record_batch(
                    [batch.column(0).slice(texts.lo, texts.hi - texts.lo), pa.array(counts), pa.array(removed),
                     _joined(texts, words, ~gone), ta.word_ranges(words.first, gone)], schema=schema)

    return run


def _joined(texts: ta.Texts, words: ta.Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, ends = ta.spaced(texts, words, keep)
    last = np.append(0, ends)[np.append(0, np.cumsum(keep))[words.first]]
    full = np.diff(last) > 0
    data = np.delete(data, last[1:][full] - 1)
    offsets = last - np.append(0, np.cumsum(full))
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def cut_repeats(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove from each text every word inside ``min_words`` consecutive words that also stand in an earlier document.

    Needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Earlier means a smaller doc_id, and repeats are judged on the texts as
    given, not on what is left of them. Words are separated by ASCII white
    space and compared as they are.

    Returns doc_id, n_words, n_removed, kept_text (the kept words joined by one
    space) and repeats (maximal runs of removed words, as word positions), one
    row for each input row. NULL and empty texts have no words and keep an
    empty text. Rows without a doc_id are kept whole and cause no removal, and
    neither do rows that repeat a doc_id remove words from each other.
    """
    if min_words <= SEED_WORDS:
        raise ValueError(f"min_words must be more than {SEED_WORDS}")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    known = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    anchors = known.mapInArrow(_list_anchors(min_words), "anchor long, context long, doc_id long, state byte")
    found = saved(anchors.repartition("anchor").mapInArrow(
        _match_contexts, "doc_id long, context long, state byte"))
    unclear = found.where(F.col("state") == OPEN).groupBy("doc_id").agg(F.collect_list("context").alias("contexts"))
    windows = saved(known.join(unclear, "doc_id").select("doc_id", "text", "contexts").mapInArrow(
        _single_windows(min_words), "anchor long, window long, doc_id long"))
    first = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = windows.join(first.where("first_id < last_id"), ["anchor", "window"]).where("doc_id > first_id")
    matched = found.where(F.col("state") == MATCHED).select("doc_id", "context", F.lit(None).cast("long").alias("window"))
    cuts = matched.unionByName(repeated.select("doc_id", F.lit(None).cast("long").alias("context"), "window"))
    cuts = cuts.groupBy("doc_id").agg(F.collect_list("context").alias("contexts"), F.collect_list("window").alias("windows"))
    none = F.array().cast("array<long>")
    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()),
                     ("repeats", pa.list_(pa.struct([("first_word", pa.int64()), ("end_word", pa.int64())])))])
    return (docs.join(cuts, "doc_id", "left")
            .select("doc_id", "text", F.coalesce("contexts", none).alias("contexts"), F.coalesce("windows", none).alias("windows"))
            .mapInArrow(_cut(min_words, out), "doc_id long, n_words long, n_removed long, kept_text string, "
                        "repeats array<struct<first_word:long,end_word:long>>"))
