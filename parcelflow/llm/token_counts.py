"""Numbers of tokens by byte-pair merging, without making the tokens.

A text is cut at special tokens, and the rest at the borders that no merge
crosses. In each piece the two neighbours of lowest rank are merged again and
again: a heap gives the next pair, and a linked list the neighbours of what has
been merged. Each merge leaves one token less, so the count is the number of
first symbols less the merges. Pieces repeat, so each process remembers
the counts of short ones.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that no merge crosses: English endings, words, numbers, marks and white space.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A process remembers so many pieces of at most so many characters, which bounds its memory.
REMEMBERED, SHORT_PIECE = 500_000, 40
#: Characters of text whose pieces are listed at once.
WINDOW = 1 << 20


@dataclass(frozen=True)
class Merges:
    """A byte-pair vocabulary.

    Attributes:
        bytes: the symbol of each byte.
        ranks: for each symbol, the rank of its merge with each symbol that may follow.
        results: the symbol that each merge gives, by rank.
        special: texts that are one token each.
    """

    bytes: list[int]
    ranks: list[dict[int, int]]
    results: list[int]
    special: list[str]


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: itself if it is visible, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(0x100 + hidden.index(b)) for b in range(256)]


def load_merges(path: str) -> Merges:
    """Read the byte-level BPE vocabulary of a ``tokenizers`` JSON file. Other kinds raise ValueError."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    model, cut = saved["model"], saved["pre_tokenizer"] or {}
    special = saved["added_tokens"]
    plain = not any(t[flag] for t in special for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    if (model["type"], cut.get("type"), cut.get("add_prefix_space"), cut.get("use_regex")) != ("BPE", "ByteLevel", False, True) \
            or saved["normalizer"] or model.get("ignore_merges") or not plain:
        raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
    ids = model["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
    for rank, (a, b) in enumerate(pairs):
        ranks[ids[a]][ids[b]] = rank
    return Merges([ids[c] for c in _byte_letters()], ranks, [ids[a + b] for a, b in pairs], [t["content"] for t in special])


def count_merged(piece: bytes, merges: Merges) -> int:
    """Tokens of one piece."""
    ranks, results, n = merges.ranks, merges.results, len(piece)
    symbols = [merges.bytes[b] for b in piece]
    # The heap holds the rank of a pair and the place of its left symbol in one number.
    heap = [rank * n + k for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := ranks[a].get(b)) is not None]
    if not heap:
        return n
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    symbols.append(-1)
    count = n
    while heap:
        rank, left = divmod(heappop(heap), n)
        symbol, right = symbols[left], after[left]
        # One side may have been merged since. A symbol that went into its left neighbour is -1.
        if symbol < 0 or ranks[symbol].get(symbols[right]) != rank:
            continue
        merged = symbols[left] = results[rank]
        symbols[right] = -1
        after[left] = following = after[right]
        count -= 1
        if following < n:
            before[following] = left
            if (rank := ranks[merged].get(symbols[following])) is not None:
                heappush(heap, rank * n + left)
        previous = before[left]
        if previous >= 0 and (rank := ranks[symbols[previous]].get(merged)) is not None:
            heappush(heap, rank * n + previous)
    return count


class Counter(dict):
    """Tokens of pieces and texts; as a dictionary it holds the counts of short pieces."""

    def __init__(self, merges: Merges):
        super().__init__()
        self.merges = merges
        self.pieces = regex.compile(PIECE)
        self.special = regex.compile("|".join(regex.escape(t) for t in sorted(merges.special, key=len, reverse=True)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        count = count_merged(piece.encode(), self.merges)
        if len(piece) <= SHORT_PIECE:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token in it is one."""
        total = at = 0
        for found in self.special.finditer(text):
            total += 1 + self._plain(text, at, found.start())
            at = found.end()
        return total + self._plain(text, at, len(text))

    def _plain(self, text: str, at: int, end: int) -> int:
        if end - at <= WINDOW:
            return sum(map(self.__getitem__, self.pieces.findall(text[at:end])))
        return sum(self[found[0]] for found in self.pieces.finditer(text[at:end]))


def token_counts(docs: DataFrame, merges: Merges, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one row for each input row.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored.
    NULL and empty texts have no bytes and no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Counter(merges))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), size.alias("n_bytes"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
