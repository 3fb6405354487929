import os
import random

import pytest
from tokenizers import Tokenizer

from parcelflow.llm import queries, token_counts

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs a vocabulary file")


def library_counts(texts):
    return [len(e.ids) for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]


def made_up_texts():
    rng = random.Random(1)
    alphabet = "aabcdeehinorst  é.,\n0日😀'<|>"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 200))) for _ in range(500)]
    return texts + ["", " ", "x" * 5000, "ab" * 3000, "<|endoftext|>", " <|endoftext|>  <|endoftext|>\n a", "don't  we'll", "\x00\x1c \x1d\x85 a\r\n"]


def test_same_counts_as_the_library(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(900, None, "x"), (0, texts[0], "x"), (None, "a", "x")],
                                 "doc_id long, text string, n_tokens string")
    merges = token_counts.load_merges(VOCABULARY)
    rows = token_counts.token_counts(docs, merges, limit=100).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) + 3
    assert [got[k].n_tokens for k in range(len(texts))] == library_counts(texts)
    assert [got[k].n_bytes for k in range(len(texts))] == [len(t.encode()) for t in texts]
    assert all(r.over_limit == (r.n_tokens > 100) for r in rows)
    assert tuple(got[900]) == (900, 0, 0, False) and got[None].n_tokens == 1
    assert token_counts.token_counts(docs.limit(0), merges).collect() == []


def test_a_very_long_text_and_forgotten_pieces(monkeypatch):
    text = "".join(random.Random(2).choice("ab c\n") for _ in range(3000))
    counter = token_counts.Counter(token_counts.load_merges(VOCABULARY))
    monkeypatch.setattr(token_counts, "WINDOW", 100)
    monkeypatch.setattr(token_counts, "REMEMBERED", 20)
    assert [counter.count(text)] == library_counts([text]) and len(counter) <= 20


def test_counts_of_whole_documents(spark, data_root):
    source = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    want = dict(zip(texts, library_counts(list(texts.values()))))
    assert {r.doc_id: r.n_tokens for r in queries.token_counts(spark, source).collect()} == want


def test_other_vocabularies_are_refused(tmp_path):
    with pytest.raises(ValueError):
        token_counts.load_merges(os.path.join(os.path.dirname(VOCABULARY), "word_bpe_49k.json"))
