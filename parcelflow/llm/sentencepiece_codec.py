"""Encoding and decoding with the pieces of a SentencePiece model, for many texts at once.

Texts are cut wherever no piece contains the two characters that meet, so the
cuts don't change the result, and each different word is encoded once per
chunk. Words of equal length advance together: the hashes of all their
substrings are looked up among the sorted hashes of the pieces, and for every
position the best last piece is kept with a pointer back to where it begins.

For a unigram model, the best is the highest sum of piece scores. For a BPE
model, a piece may only follow another if merging by rank would keep the two
apart, and then exactly one last piece remains at each position. So both kinds
give the ids that the SentencePiece library gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from parcelflow.llm import text_arrays as ta

SPACE = 0x2581
NORMAL, BYTE, BPE, UNIGRAM = 1, 6, 2, 1
#: Words of more characters are encoded one by one.
LONG_WORD = 100
WORDS_AT_ONCE = 20_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_NEVER = np.iinfo(np.int32).max
_MEMORY = 1 << 20


class Pieces(NamedTuple):
    """The pieces of a model as arrays; index ``len(raw)`` in rank, left and right stands for an unknown character."""

    keys: np.ndarray  # sorted hashes of the pieces that texts can have
    ids: np.ndarray  # their ids
    score: np.ndarray  # of each id, for a unigram model
    merged: bool  # whether it is a BPE model
    rank: np.ndarray  # when the merge that makes a piece comes; -1 for single characters
    left: np.ndarray  # the two pieces that this merge joins
    right: np.ndarray
    pair_keys: np.ndarray  # sorted pairs of pieces that can be merged, and the ranks of the results
    pair_ranks: np.ndarray
    inside: np.ndarray  # bit table of neighbouring characters that some piece contains
    longest: int
    byte_ids: np.ndarray
    raw: list[bytes]  # what each id decodes to
    prefix: bool  # whether a space is put before each text


def _hash_rows(codes: np.ndarray) -> np.ndarray:
    return ta.mixed(codes.astype(np.uint64) + np.uint64(1))


def _meeting(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Place in the bit table of two neighbouring characters."""
    return ((first.astype(np.uint64) << np.uint64(21) | second.astype(np.uint64)) * _STEP >> np.uint64(42)).astype(np.int64)


def _last_merge(text: str, known: dict[str, int], rank: dict[str, float]) -> tuple[int, int] | None:
    """The two pieces that are joined last when a piece is merged from its characters."""
    parts, last = list(text), None
    while len(parts) > 1:
        options = [(rank[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in rank]
        if not options:
            return None
        k = min(options)[1]
        last = (known.get(parts[k], -1), known.get(parts[k + 1], -1))
        parts[k:k + 2] = [parts[k] + parts[k + 1]]
    return last


def load_pieces(path: str) -> Pieces:
    """Read a model file, a BPE or unigram model with byte pieces that leaves characters as they are."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kind = model.normalizer_spec, model.trainer_spec.model_type
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or kind not in (BPE, UNIGRAM):
        raise ValueError("only BPE and unigram models that keep characters and spaces as they are can be used")
    return make_pieces([(p.piece, p.score, p.type) for p in model.pieces], kind == BPE, rules.add_dummy_prefix)


def make_pieces(pieces: list[tuple[str, float, int]], merged: bool, prefix: bool = True) -> Pieces:
    """Tables for pieces given as (text, score, type) in the order of their ids."""
    n = len(pieces)
    known = {text: k for k, (text, _, kind) in enumerate(pieces) if kind == NORMAL}
    byte_ids = np.array([k for _, k in sorted((text, k) for k, (text, _, kind) in enumerate(pieces) if kind == BYTE)])
    if len(byte_ids) != 256 or not known:
        raise ValueError("the model needs a piece for every byte")
    rank, left, right = np.full(n + 1, -1, np.int32), np.full(n + 1, n, np.int32), np.full(n + 1, n, np.int32)
    pairs = {}
    if merged:
        order = {text: k for k, text in enumerate(sorted((t for t in known if len(t) > 1), key=lambda t: -pieces[known[t]][1]))}
        for text, place in order.items():
            last = _last_merge(text, known, order)
            if last is None:
                raise ValueError(f"merging never gives the piece {text!r}")
            k = known[text]
            rank[k], left[k], right[k] = place, *last
            pairs |= {known[text[:i]] * (n + 1) + known[text[i:]]: place
                      for i in range(1, len(text)) if text[:i] in known and text[i:] in known}
    pair_keys = np.array(sorted(pairs), np.int64)
    texts = list(known)
    hashes = np.array([_text_hash(t) for t in texts], np.uint64)
    order = np.argsort(hashes)
    inside = np.zeros(1 << 22, bool)
    meet = [(ord(a), ord(b)) for t in texts for a, b in zip(t, t[1:])]
    if meet:
        inside[_meeting(*np.array(meet).T)] = True
    raw = [text.replace(chr(SPACE), " ").encode() if kind == NORMAL else b"" for text, _, kind in pieces]
    for value, k in enumerate(byte_ids.tolist()):
        raw[k] = bytes([value])
    score = np.array([p[1] for p in pieces] + [min(pieces[k][1] for k in known.values()) - 10])
    return Pieces(hashes[order], np.array(list(known.values()), np.int32)[order], score, merged, rank, left, right, pair_keys,
                  np.array([pairs[k] for k in pair_keys.tolist()], np.int32), inside, max(map(len, texts)), byte_ids, raw, prefix)


def _text_hash(text: str) -> int:
    h = np.zeros(1, np.uint64)
    for value in _hash_rows(np.array([ord(c) for c in text])):
        h = h * _STEP + value
    return int(ta.mixed(h)[0])


class Encoder:
    """Encodes texts. Remembers which pairs of pieces can stand next to each other."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.unknown = pieces, len(pieces.raw)
        self.bucket = np.searchsorted(pieces.keys, np.arange((1 << 18) + 1, dtype=np.uint64) << np.uint64(46))
        self.bucket[-1] = len(pieces.keys)
        self.deepest = int(np.diff(self.bucket).max())
        self.seen, self.fits = np.full(_MEMORY, -1, np.int64), np.zeros(_MEMORY, bool)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Id of the piece with each hash, or -1."""
        keys, at = self.pieces.keys, self.bucket[hashes >> np.uint64(46)]
        found = np.full(hashes.shape, -1, np.int32)
        for step in range(self.deepest):
            place = np.minimum(at + step, len(keys) - 1)
            hit = keys[place] == hashes
            found[hit] = self.pieces.ids[place[hit]]
        return found

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging by rank leaves a piece a and a following piece b as they are.

        Undoes the merges of both, latest first, and asks each time whether the
        pieces that then meet would have been merged before.
        """
        p, out = self.pieces, np.ones(len(a), bool)
        rows, limit = np.arange(len(a)), np.full(len(a), _NEVER, np.int32)
        while len(rows) and len(p.pair_keys):
            key = a.astype(np.int64) * (self.unknown + 1) + b
            place = np.minimum(np.searchsorted(p.pair_keys, key), len(p.pair_keys) - 1)
            early = (p.pair_keys[place] == key) & (p.pair_ranks[place] < limit)
            out[rows[early]] = False
            in_a, in_b = p.rank[a], p.rank[b]
            undo_a = in_a > in_b
            limit = np.where(undo_a, in_a, in_b + 1)
            go_on = ~early & (np.maximum(in_a, in_b) >= 0)
            a, b = np.where(undo_a, p.right[a], a), np.where(undo_a, b, p.left[b])
            rows, a, b, limit = rows[go_on], a[go_on], b[go_on], limit[go_on]
        return out

    def _can_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a.astype(np.int64) * (self.unknown + 1) + b
        slot = (key.astype(np.uint64) * _STEP >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(self.seen[slot] != key)
        out = self.fits[slot]
        if len(new):
            some, back = np.unique(key[new], return_inverse=True)
            fits = self._stay_apart((some // (self.unknown + 1)).astype(np.int32), (some % (self.unknown + 1)).astype(np.int32))
            out[new] = fits[back]
            self.seen[slot[new]], self.fits[slot[new]] = key[new], out[new]
        return out

    def _words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words of one length, given as rows of characters: ids, with -1 where none begins."""
        p, (count, n) = self.pieces, codes.shape
        values, ids = _hash_rows(codes), []
        hashes = np.zeros((count, n + 1), np.uint64)
        for size in range(1, min(n, p.longest) + 1):
            hashes = hashes[:, :n - size + 1] * _STEP + values[:, size - 1:]
            ids.append(self._find(ta.mixed(hashes)))
        ids[0] = np.where(ids[0] < 0, self.unknown, ids[0])
        total = np.full((count, n + 1), -np.inf)
        total[:, 0] = 0
        last, back = np.full((count, n + 1), self.unknown, np.int32), np.zeros((count, n + 1), np.int32)
        for end in range(1, n + 1):
            for size in range(1, min(end, p.longest) + 1):
                piece = ids[size - 1][:, end - size]
                rows = np.flatnonzero((piece >= 0) & (total[:, end - size] > -np.inf))
                if p.merged and end > size and len(rows):
                    rows = rows[self._can_follow(last[rows, end - size], piece[rows])]
                score = total[rows, end - size] + (0 if p.merged else p.score[piece[rows]])
                better = score > total[rows, end]
                rows = rows[better]
                total[rows, end], last[rows, end], back[rows, end] = score[better], piece[rows], end - size
        out, at = np.full((count, n), -1, np.int32), np.full(count, n)
        rows = np.arange(count)
        while len(rows):
            begin = back[rows, at[rows]]
            out[rows, begin] = last[rows, at[rows]]
            at[rows] = begin
            rows = rows[begin > 0]
        return out

    def encode(self, texts: ta.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text begins in them."""
        p = self.pieces
        codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        offsets = np.append(0, np.cumsum(texts.data & 0xC0 != 0x80))[texts.offsets]
        if p.prefix:
            full = np.diff(offsets) > 0
            codes = np.insert(codes, offsets[:-1][full], 0x20)
            offsets = offsets + np.append(0, np.cumsum(full))
        codes = np.where(codes == 0x20, np.uint32(SPACE), codes)
        if not len(codes):
            return np.zeros(0, np.int32), offsets
        cut = np.ones(len(codes), bool)
        cut[1:] = ~p.inside[_meeting(codes[:-1], codes[1:])]
        cut[offsets[:-1][offsets[:-1] < len(codes)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(codes))
        _, one, word = np.unique(ta.segment_hashes(_hash_rows(codes), starts, ends), return_index=True, return_inverse=True)
        size = (ends - starts)[one]
        # Tokens of the different words, at the places of their characters; -1 where no token begins.
        base = np.cumsum(size) - size
        tokens = np.full(int(size.sum()), -1, np.int32)
        order = np.argsort(size, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(size[order])) + 1):
            n = int(size[same[0]])
            step = WORDS_AT_ONCE if n <= LONG_WORD else max(1, WORDS_AT_ONCE * LONG_WORD // n)
            for part in (same[k:k + step] for k in range(0, len(same), step)):
                span = np.arange(n)
                rows = codes[starts[one[part]][:, None] + span]
                tokens[base[part][:, None] + span] = self._words(rows) if n <= LONG_WORD else [self._long_word(r) for r in rows]
        length = size[word]
        flat = tokens[np.repeat(base[word], length) + np.arange(len(codes)) - np.repeat(starts, length)]
        return self._with_bytes(flat, codes, offsets)

    def _with_bytes(self, flat: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Drop the places without a token and put the bytes of unknown characters in their place."""
        wide = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        count = np.where(flat == self.unknown, wide, flat >= 0)
        out, end = np.repeat(flat, count), np.cumsum(count)
        lost = np.flatnonzero(flat == self.unknown)
        if len(lost):
            raw = np.frombuffer(codes[lost].tobytes().decode("utf-32-le").encode(), np.uint8)
            out[out == self.unknown] = self.pieces.byte_ids[raw]
        return out, np.append(0, end)[offsets]

    def _long_word(self, codes: np.ndarray) -> np.ndarray:
        """The same as ``_words`` for one word of any length, with memory for a few positions at a time."""
        p, n = self.pieces, len(codes)
        values = _hash_rows(codes)
        hashes, ids = np.zeros(n + 1, np.uint64), []
        for size in range(1, p.longest + 1):
            hashes = hashes[:n - size + 1] * _STEP + values[size - 1:]
            ids.append(self._find(ta.mixed(hashes)).tolist())
        known: dict[tuple[int, int], bool] = {}
        total, last, back = [0.0] + [-np.inf] * n, [self.unknown] * (n + 1), [0] * (n + 1)
        for end in range(1, n + 1):
            for size in range(1, min(end, p.longest) + 1):
                begin = end - size
                piece = ids[size - 1][begin]
                if piece < 0:
                    if size > 1:
                        continue
                    piece = self.unknown
                if p.merged and begin:
                    pair = (last[begin], piece)
                    if pair not in known:
                        known[pair] = bool(self._stay_apart(*(np.array([x], np.int32) for x in pair))[0])
                    if not known[pair]:
                        continue
                score = total[begin] + (0 if p.merged else p.score[piece])
                if score > total[end]:
                    total[end], last[end], back[end] = score, piece, begin
        out, end = np.full(n, -1, np.int32), n
        while end:
            out[back[end]], end = last[end], back[end]
        return out


def _decoder(pieces: Pieces):
    sizes = np.array([len(r) for r in pieces.raw] + [0])
    base = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces.raw), np.uint8)

    def decode(ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of the ids from offset to offset; ids that no piece has are left out."""
        ids = np.where((ids < 0) | (ids >= len(pieces.raw)), len(pieces.raw), ids)
        size = sizes[ids]
        end = np.append(0, np.cumsum(size))
        raw = data[np.arange(end[-1]) + np.repeat(base[ids] - end[:-1], size)].tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(end[offsets[:-1]].tolist(), end[offsets[1:]].tolist())]
        return [t[1:] if pieces.prefix and t.startswith(" ") else t for t in texts]

    return decode


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id and ids, the token ids of the whole text, one row for each input row.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. A
    NULL text has NULL ids, an empty one none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for texts in ta.chunks(batch.column(1)):
                ids, offsets = encoder.encode(texts)
                rows = batch.slice(texts.lo, texts.hi - texts.lo)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()),
                                                 mask=rows.column(1).is_null())
                yield pa.record_batch([rows.column(0), lists], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """doc_id, ids and their text from rows of doc_id and ids; NULL ids give a NULL text.

    Gives back every text that ``encode`` was given, but for the character
    U+2581, which stands for a space in the pieces and comes back as one.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_text = _decoder(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                lists = rows.column(1)
                size = pa.compute.list_value_length(lists).fill_null(0).to_numpy()
                texts = to_text(lists.flatten().fill_null(-1).to_numpy(), np.append(0, np.cumsum(size)))
                text = pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))
                yield pa.record_batch([rows.column(0), lists, text], names=["doc_id", "ids", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
