"""Near-duplicate documents by SimHash fingerprints, compared at anchor points.

A fingerprint has a bit for each of 64 majority votes among the XXH64 values
of the document's word shingles. Documents link where at most ``max_bits`` (3
at the most) of the bits differ.

To find the links, each half of a fingerprint is laid over a perfect Hamming
code: 31 of its bits are at most one bit from exactly one codeword, its home
anchor. Of three differing bits, one half has at most one, so there the home
anchor of one fingerprint is at most two bits from the other. Each fingerprint
therefore goes to its home and to the other codewords within two bits (16 at
most), and is compared with those at home there.

Equal fingerprints are compared once. The links found at an anchor are at once
reduced to a forest, so that groups of many near copies don't make all pairs,
and anchors that are home to many fingerprints are split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelflow.llm import text_arrays as ta
from parcelflow.llm.components import linked_to_smallest, smallest_reachable
from parcelflow.llm.work_tables import saved

#: Seed of the shingle hashes.
SEED = 42
#: Fingerprints at home at one anchor that one task compares.
HOMES_PER_TASK = 4096
#: Comparisons that a task makes at a time.
PAIRS_AT_ONCE = 2_000_000

_CODE_BITS = np.uint64((1 << 31) - 1)
_CHECKS = [np.uint64(sum(1 << i for i in range(31) if (i + 1) >> k & 1)) for k in range(5)]
#: For each syndrome, the bits to flip to reach the codewords within two bits; the nearest comes first.
_FLIPS = np.zeros((32, 16), np.uint64)
for _s in range(1, 32):
    _FLIPS[_s] = [1 << _s - 1] + [1 << i - 1 | 1 << (i ^ _s) - 1 for i in range(1, 32) if i < i ^ _s]

_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_PLACES = pa.schema([("anchor", pa.int64()), ("fingerprint", pa.int64()), ("node", pa.int64()), ("home", pa.bool_())])


def _text_fingerprints(texts: ta.Texts, shingle_words: int) -> np.ndarray:
    words = ta.find_words(texts, ta.SPACED_WORD)
    counts = np.diff(words.first)
    out = np.zeros(len(counts), np.uint64)
    data, ends = ta.spaced(ta.Texts(texts.lo, texts.hi, ta.LOWER[texts.data], texts.offsets), words,
                           np.ones(len(words.starts), bool))
    starts = np.append(0, ends)[:-1]
    short = np.flatnonzero((counts > 0) & (counts < shingle_words))
    begin = np.sort(np.append(ta.run_starts(words.first, shingle_words), words.first[short]))
    if not len(begin):
        return out
    text = np.searchsorted(words.first, begin, "right") - 1
    last = np.minimum(begin + shingle_words, words.first[text + 1]) - 1
    raw = data.tobytes()
    shingles = (raw[s:e] for s, e in zip(starts[begin].tolist(), (ends[last] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(begin))
    full = np.flatnonzero(counts)
    at = np.searchsorted(text, full)
    half = np.diff(np.append(at, len(text))).astype(np.uint64)
    # Two counters of 32 bits share each value.
    lanes, low = np.uint64(1 << 32 | 1), np.uint64((1 << 32) - 1)
    for bit in range(32):
        votes = np.add.reduceat(hashes >> np.uint64(bit) & lanes, at)
        for shift, count in ((bit, votes & low), (bit + 32, votes >> np.uint64(32))):
            out[full] |= (count * np.uint64(2) > half).astype(np.uint64) << np.uint64(shift)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long) of every document.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle; a NULL text or one without
    words has fingerprint zero.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_text_fingerprints(texts, shingle_words) for texts in ta.chunks(batch.column(1))]
            if found:
                yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found).view(np.int64))],
                                      names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 50_000):
            prints, nodes = (c.to_numpy() for c in batch.slice(lo, 50_000).columns)
            for half in (0, 1):
                bits = prints.view(np.uint64) >> np.uint64(32 * half) & _CODE_BITS
                syndrome = sum((np.bitwise_count(bits & check) & 1).astype(np.int64) << k for k, check in enumerate(_CHECKS))
                anchors = (bits[:, None] ^ _FLIPS[syndrome]) | np.uint64(half << 31)
                use = np.ones(anchors.shape, bool)
                use[syndrome == 0, 1:] = False
                row, place = np.nonzero(use)
                yield pa.record_batch([anchors[use].view(np.int64), prints[row], nodes[row], place == 0], schema=_PLACES)


def _compare(max_bits: int):
    """Link the fingerprints of a task that are at home at an anchor with those that come to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if not rows:
            return
        anchor, part, prints, node, home = (np.concatenate(x) for x in zip(*rows))
        prints = prints.view(np.uint64)
        order = np.lexsort((part, anchor))
        anchor, part, prints, node, home = anchor[order], part[order], prints[order], node[order], home[order]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1])
        group = np.cumsum(new) - 1
        at_home = np.flatnonzero(home)
        first = np.searchsorted(group[at_home], np.arange(group[-1] + 2))
        pairs = np.diff(first)[group]
        links, held, lo = [], 0, 0
        total = np.cumsum(pairs)
        while lo < len(pairs):
            done = total[lo - 1] if lo else 0
            hi = max(lo + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
            count = pairs[lo:hi]
            comer = np.repeat(np.arange(lo, hi), count)
            rank = np.arange(len(comer)) - np.repeat(np.cumsum(count) - count, count)
            host = at_home[first[group[comer]] + rank]
            near = (node[host] != node[comer]) & (np.bitwise_count(prints[host] ^ prints[comer]) <= max_bits)
            if near.any():
                links.append(linked_to_smallest(node[host[near]], node[comer[near]]))
                held += len(links[-1][0])
            if held > PAIRS_AT_ONCE:
                links = [linked_to_smallest(*(np.concatenate(x) for x in zip(*links)))]
                held = len(links[0][0])
            lo = hi
        if links:
            yield pa.record_batch(list(linked_to_smallest(*(np.concatenate(x) for x in zip(*links)))), schema=_LINKS)

    return run


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most ``max_bits`` bits, directly or in steps.

    ``prints`` has fingerprint and node, each fingerprint once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    places = prints.select("fingerprint", "node").mapInArrow(
        _to_anchors, "anchor long, fingerprint long, node long, home boolean")
    # At most one anchor for every HOMES_PER_TASK / 2 fingerprints, so the table stays small enough to broadcast.
    crowded = (places.where("home").groupBy("anchor").count().where(F.col("count") > HOMES_PER_TASK)
               .select("anchor", F.ceil(F.col("count") / HOMES_PER_TASK).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    # Those at home go to one part and to the others as comers; comers go to all parts.
    dealt = (places.join(F.broadcast(crowded), "anchor", "left")
             .withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select("anchor", "part", "fingerprint", "node", (F.col("home") & (F.col("own") == F.col("part"))).alias("home")))
    return dealt.repartition("anchor", "part").mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The fingerprint and the group of near duplicates of every document.

    Needs ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links, the document's own included; one row
    for each input row. Documents without words have fingerprint zero and link
    like any others. Rows without a doc_id get the group of their fingerprint,
    NULL if no row with a doc_id has it.
    """
    all_prints = saved(fingerprints(docs, shingle_words))
    prints = all_prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = smallest_reachable(near_links(prints.where("node IS NOT NULL"), max_bits))
    known = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return all_prints.join(known, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose doc_id is the smallest of their near-duplicate group.

    Of rows that repeat a doc_id and its text, one stays; other texts under the
    same doc_id stay with it. Rows without a doc_id all stay.
    """
    text_hash = "text_hash_" + "_".join(docs.columns)
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    known = docs.join(kept.hint("merge"), docs["doc_id"] == kept["kept_id"], "left_semi")
    known = known.withColumn(text_hash, F.xxhash64("text")).dropDuplicates(["doc_id", text_hash]).drop(text_hash)
    return known.unionByName(docs.where("doc_id IS NULL"))
