import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from parcelflow.llm import sentencepiece_codec as codec
from parcelflow.llm import text_arrays as ta

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
BYTES = [(f"<0x{k:02X}>", 0.0, codec.BYTE) for k in range(256)]


def made_up_texts():
    rng = random.Random(1)
    alphabet = "aabcdeehinorst  é.,\n0日😀"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 160))) for _ in range(400)]
    return texts + ["", " ", "   a  b ", "aaaaaaaaaaaaaaaaa", "ab" * 400, "x\x00\t\r\n", "日本語の文章には空白がない。", "hello" * 60, "́e", "<s></s><0x41>"]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a model file")
def test_same_ids_as_the_library_and_back(spark):
    texts, pieces = made_up_texts(), codec.load_pieces(MODEL)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(900, None, "x"), (0, texts[0], "x")],
                                 "doc_id long, text string, ids string")
    encoded = codec.encode(docs, pieces)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    want = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert [got[k] for k in range(len(texts))] == want and got[900] is None
    back = codec.decode(encoded, pieces).collect()
    assert len(back) == len(texts) + 2
    assert all(r.text == (texts[r.doc_id] if r.doc_id < 900 else None) for r in back)
    assert codec.encode(docs.limit(0), pieces).collect() == []


def test_unigram_finds_the_best_split():
    rng = random.Random(2)
    pieces = {c: -5 - rng.random() for c in "▁abc"}
    while len(pieces) < 60:
        pieces["".join(rng.choice("abc") for _ in range(rng.randint(2, 5)))] = -4 - 6 * rng.random()
    pieces["▁ab"] = -3.0
    table = codec.make_pieces([(t, s, codec.NORMAL) for t, s in pieces.items()] + BYTES, merged=False)
    names = list(pieces)

    def best(text):
        found = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            found[end] = max(found[k] + pieces[text[k:end]] for k in range(end) if text[k:end] in pieces)
        return found[-1]

    texts = ["".join(rng.choice("abc ") for _ in range(rng.choice([5, 30, 130]))) for _ in range(200)]
    encoder = codec.Encoder(table)
    for part in ta.chunks(pa.array(texts), limit=3000):
        ids, offsets = encoder.encode(part)
        for text, a, b in zip(texts[part.lo:part.hi], offsets, offsets[1:]):
            marked = "▁" + text.replace(" ", "▁")
            split = [names[k] for k in ids[a:b]]
            assert "".join(split) == marked
            assert sum(pieces[p] for p in split) == pytest.approx(best(marked))


def test_unusable_models():
    with pytest.raises(ValueError):
        codec.make_pieces([("a", 0.0, codec.NORMAL)], merged=True)
