"""Selection of documents by cross-entropy difference.

Two models of word pairs are matched: the same vocabulary, smoothing and weight
of data. One is of the target, a set of documents that are as text should be,
and one of the background, all documents. For each token of a document, the
loss under the background model less that under the target model says how much
more it belongs to the target. A document is never scored by its own counts,
since most pairs are rare and would only say which documents are in the target.

The counts grow with the corpus, so no process holds them all. Documents are
dealt to blocks. Each block asks for every different word and pair in it once,
the counts of all blocks are added up where their hashes lead, and the sums go
back to the blocks that asked. A pass before counts tokens and words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm import text_arrays as ta
from parcelflow.llm.work_tables import saved

#: Bytes of text in a block, on average. There are as many buckets as blocks, so this bounds the memory of all tasks.
BLOCK_BYTES = 5 << 20
#: Bytes of text whose tokens are looked for at once. The arrays for so many fit a processor's cache.
PIECE_BYTES = 1 << 18
#: The number of different words is worked out from so many of their smallest hashes. Up to so many words it is exact.
LEAST_HASHES = 4096
#: Weight of a word's own frequency against the words seen after the one before it.
PRIOR = 100.0

_SPACE, _ALONE, _REST, _WORD, _LETTER = range(5)
#: Part of each byte in a token: ASCII letters and digits and letters of two bytes join to words. Line ends, marks and
#: characters of three or more bytes, many of whose scripts have no spaces, stand alone.
_KIND = np.full(256, _ALONE, np.uint8)
_KIND[:0x21] = _SPACE
_KIND[0x0A] = _ALONE
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = _WORD
_KIND[0x80:0xC0], _KIND[0xC3:0xE0] = _REST, _LETTER
#: Value of each byte in the hash of a word. Spaces have none, so a word can be taken up to where the next one starts.
_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[_KIND == _SPACE] = 0

#: Stands before the first token of a text. Hashes of words are even and those of pairs odd.
_START, _ODD = np.uint64(0), np.uint64(1)
_ASKED = "bucket long, block long, counts binary"
_TOLD = "block long, bucket long, counts binary"
#: What a block has of a word or pair, and what the whole corpus has of it. A block always has far less than 2^32 tokens.
_COUNT = np.dtype([("gram", np.uint64), ("target", np.uint32), ("background", np.uint32)])
_SUM = np.dtype([("target", np.uint64), ("background", np.uint64)])
_MEASURED = "doc_id long, n_tokens long, n_bytes long, hashes array<long>"
_LOSSES = "doc_id long, n_tokens long, target_loss double, background_loss double"


def _tokens(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, and the number of tokens of each text."""
    kind = np.frombuffer(texts.data.tobytes().translate(_KIND.tobytes()), np.uint8)
    n = len(kind)
    opens = kind >= _WORD
    after_word = np.zeros(n + 1, bool)
    after_word[1:] = opens
    after_word[2:] |= (kind[1:] == _REST) & (kind[:-1] == _LETTER)
    after_word[texts.offsets] = False
    starts = np.flatnonzero((kind == _ALONE) | opens & ~after_word[:n])
    hashes = ta.segment_hashes(_VALUES.take(texts.data), starts, np.append(starts[1:], n)[:len(starts)])
    # No word has the hash of _START.
    return np.maximum(hashes & ~_ODD, np.uint64(2)), np.diff(np.searchsorted(starts, texts.offsets))


def _grams(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, with _START before each text that has any; the text of each; and where the pairs end.

    A pair ends at every token, and begins with what stands before it.
    """
    found = [_tokens(texts) for part in column.chunks for texts in ta.chunks(part, PIECE_BYTES)]
    sizes = np.concatenate([np.zeros(0, np.int64), *(n for _, n in found)])
    full = np.flatnonzero(sizes)
    sizes = sizes[full]
    ends = np.arange(sizes.sum()) + np.repeat(np.arange(1, len(full) + 1), sizes)
    words = np.full(len(ends) + len(full), _START)
    words[ends] = np.concatenate([np.zeros(0, np.uint64), *(hashes for hashes, _ in found)])
    return words, np.repeat(full, sizes + 1), ends


def _with_pairs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    pairs = ta.mixed(words[ends - 1] * np.uint64(0x9E3779B97F4A7C15) + ta.mixed(words[ends])) | _ODD
    return np.concatenate([words, pairs])


def _order(hashes: np.ndarray) -> np.ndarray:
    """The places of the hashes in ascending order, equal ones in the order of their places."""
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    # Sorting the numbers themselves is many times faster than sorting places by them, so each place replaces the last bits.
    keys = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    order = (keys & places).astype(np.int64)
    found = hashes[order]
    return order if (found[1:] >= found[:-1]).all() else np.argsort(hashes, kind="stable")


def _packed(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each slice of the records, with bytes of equal rank together, so that the zeros of small numbers can be compressed."""
    width = records.itemsize
    raw, data = records.view(np.uint8).reshape(-1, width), np.empty(records.nbytes, np.uint8)
    ends = np.append(0, np.cumsum(sizes, dtype=np.int64))
    for lo, hi in itertools.pairwise(ends.tolist()):
        data[lo * width:hi * width].reshape(width, hi - lo)[:] = raw[lo:hi].T
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends * width), pa.py_buffer(data)]).cast(pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The records of all slices, and how many each slice has."""
    slices = [np.frombuffer(raw.as_buffer(), np.uint8).reshape(kind.itemsize, -1) for raw in column]
    sizes = np.array([s.shape[1] for s in slices])
    raw, lo = np.empty((sizes.sum(), kind.itemsize), np.uint8), 0
    for s in slices:
        raw[lo:lo + s.shape[1]] = s.T
        lo += s.shape[1]
    return raw.reshape(-1).view(kind), sizes


def _documents(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a block, and which of them are in the target."""
    marks = rows.column("in_target").to_numpy()
    docs, ids = rows.filter(pa.array(~marks)), rows.column("doc_id")
    known = ids.is_valid().to_numpy()
    ids = ids.fill_null(0).to_numpy()
    return docs, (np.isin(ids, ids[marks]) & known)[~marks]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens and bytes of each text, and in one more row the smallest hashes of words in all of them."""
    least = np.zeros(0, np.uint64)
    for batch in batches:
        for texts in ta.chunks(batch.column(1)):
            hashes, n_tokens = _tokens(texts)
            if len(least) == LEAST_HASHES:
                hashes = hashes[hashes < least[-1]]
            least = np.union1d(least, hashes)[:LEAST_HASHES]
            n = texts.hi - texts.lo
            yield pa.record_batch([batch.column(0).slice(texts.lo, n), pa.array(n_tokens, pa.int64()), pa.array(np.diff(texts.offsets), pa.int64()),
                                   pa.nulls(n, pa.list_(pa.int64()))], names=["doc_id", "n_tokens", "n_bytes", "hashes"])
    yield pa.record_batch([pa.nulls(1, pa.int64())] * 3 + [pa.array([(least >> _ODD).astype(np.int64)], pa.list_(pa.int64()))],
                          names=["doc_id", "n_tokens", "n_bytes", "hashes"])


def _corpus_size(docs: DataFrame, target: DataFrame) -> tuple[int, int, int, int]:
    """Bytes of text, different words, and tokens of the target and of all documents."""
    measured = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, _MEASURED))
    n_bytes, size = measured.agg(F.coalesce(F.sum("n_bytes"), F.lit(0)), F.coalesce(F.sum("n_tokens"), F.lit(0))).first()
    inside = measured.join(target, "doc_id", "left_semi").agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    least = [r.hash for r in measured.select(F.explode("hashes").alias("hash")).distinct().orderBy("hash").limit(LEAST_HASHES).collect()]
    n_words = len(least) if len(least) < LEAST_HASHES else round((LEAST_HASHES - 1) * 2**63 / least[-1])
    return n_bytes, n_words, inside, size


def _ask(buckets: int):
    """Every different word and pair of a block with its counts, dealt to buckets by the hash."""
    edges = np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)

    def run(rows: pa.Table) -> pa.Table:
        docs, chosen = _documents(rows)
        words, text, ends = _grams(docs.column("text"))
        grams, inside = _with_pairs(words, ends), chosen[np.append(text, text[ends])]
        seen, background = np.unique(grams, return_counts=True)
        counts = np.zeros(len(seen), _COUNT)
        counts["background"] = background
        part, target = np.unique(grams[inside], return_counts=True)
        counts["target"][np.searchsorted(seen, part)] = target
        cuts = np.searchsorted(seen, edges)
        sizes = np.diff(cuts, append=len(seen))
        # Differences have fewer bytes than hashes; each slice starts anew.
        counts["gram"] = np.diff(seen, prepend=np.uint64(0))
        counts["gram"][cuts[sizes > 0]] = seen[cuts[sizes > 0]]
        # A block without words asks for nothing, but is told so.
        bucket = np.flatnonzero(sizes) if len(seen) else np.zeros(1, np.int64)
        return pa.table([pa.array(bucket), pa.array(np.full(len(bucket), rows.column("block")[0].as_py())),
                         _packed(counts, sizes[bucket])], names=["bucket", "block", "counts"])

    return run


def _tell(asked: pa.Table) -> pa.Table:
    """The counts in the whole corpus of what each block has asked for, in the same order."""
    counts, sizes = _unpacked(asked.column("counts"), _COUNT)
    sums = np.empty(len(counts), _SUM)
    if len(counts):
        grams = np.append(np.uint64(0), np.cumsum(counts["gram"], dtype=np.uint64))
        grams = grams[1:] - np.repeat(grams[np.cumsum(sizes) - sizes], sizes)
        order = _order(grams)
        first = np.flatnonzero(ta.changes(grams[order]))
        for name in _SUM.names:
            sums[name][order] = np.repeat(np.add.reduceat(counts[name][order], first, dtype=np.uint64), np.diff(first, append=len(order)))
    return pa.table([asked.column("block"), asked.column("bucket"), _packed(sums, sizes)], names=["block", "bucket", "counts"])


def _score(n_words: int, target_size: int, background_size: int, rows: pa.Table, told: pa.Table) -> pa.Table:
    """Mean losses of the documents of a block under both models, each without the document itself."""
    docs, chosen = _documents(rows)
    words, text, ends = _grams(docs.column("text"))
    n_tokens = np.bincount(text[ends], minlength=docs.num_rows)
    means = [np.zeros(docs.num_rows)] * 2
    if len(ends):
        sums, _ = _unpacked(told.sort_by("bucket").column("counts"), _SUM)
        sizes = [target_size, background_size]
        target, background = (sums[name].astype(float) for name in _SUM.names)
        if not sizes[0]:
            target, sizes[0], chosen = background, sizes[1], np.ones(len(chosen), bool)
        grams, owner = _with_pairs(words, ends), text[ends]
        order = _order(grams)
        # Texts ascend among equal words and among equal pairs, so those of one text stand together.
        grams, holder = grams[order], np.append(text, owner)[order]
        first = np.flatnonzero(ta.changes(grams, holder))
        own, holder, gram = np.diff(first, append=len(order)), holder[first], np.cumsum(ta.changes(grams[first])) - 1
        found, means = np.empty(len(order)), []
        for total, size, member in ((target, sizes[0], chosen), (background, sizes[1], np.ones(len(chosen), bool))):
            weight = min(sizes) / size
            found[order] = np.repeat(weight * (total[gram] - own * member[holder]), own)
            rest = weight * (size - n_tokens * member)
            chance = (found[ends] + 1) / (rest + n_words)[owner]
            chance = (found[len(words):] + PRIOR * chance) / (found[ends - 1] + PRIOR)
            means.append(np.bincount(owner, -np.log(chance), docs.num_rows) / np.maximum(n_tokens, 1))
    return pa.table([docs.column("doc_id"), pa.array(n_tokens, pa.int64()), *(pa.array(m, pa.float64(), mask=n_tokens == 0) for m in means)],
                    names=["doc_id", "n_tokens", "target_loss", "background_loss"])


def cross_entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss and score for each input row.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. All
    of it is the background; its documents with an id in ``target`` (doc_id)
    are the target. The losses are means per token over the whole text, and
    score is background_loss less target_loss: the higher, the more like the
    target. NULL texts and those without tokens have NULL for all three
    figures. Without target documents both models are alike.
    """
    chosen = target.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"))
    n_bytes, *sizes = _corpus_size(docs, chosen)
    blocks = n_bytes // BLOCK_BYTES + 1
    # Rows without an id are dealt by their text.
    block = F.pmod(F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")), F.lit(blocks))
    marks = chosen.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("in_target"))
    rows = (docs.select(F.col("doc_id").cast("long"), "text", F.lit(False).alias("in_target")).unionByName(marks)
            .select(block.alias("block"), "doc_id", "text", "in_target"))
    told = rows.groupBy("block").applyInArrow(_ask(blocks), _ASKED).groupBy("bucket").applyInArrow(_tell, _TOLD)
    found = rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(lambda rows, told: _score(*sizes, rows, told), _LOSSES)
    return found.withColumn("score", F.col("background_loss") - F.col("target_loss"))
