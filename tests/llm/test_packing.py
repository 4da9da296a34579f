import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from sewercast.llm.packing import Limits, WordIds, fill_sequences, pack_examples

pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


# Texts made up for the test: odd white space, contractions, a special token's text, long words.
TEXTS = ["", " ", "Hello there.", "a  b   c\n\n d \n e\t f", "it's  we'll 12 3.5% ünï 漢字 🙂 x", "<|endoftext|> a<|endoftext|>",
         "end \n", "  lead", "a  b  c", "x" * 5000 + " y", "word " * 3000, None]


def test_pieces_give_the_tokenizers_ids(tokenizer_path):
    words = WordIds(tokenizer_path)
    for text in filter(None, TEXTS):
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == want, text[:30]


def test_long_texts_are_cut_without_changing_ids(tokenizer_path, monkeypatch):
    words = WordIds(tokenizer_path)
    text = "Some  words, and\nmore of them. " * 200
    want = words.encode(text)
    monkeypatch.setattr("sewercast.llm.packing.LONG_TEXT", 50)
    assert words.encode(text) == want


def test_sequences_hold_every_token_once_within_all_limits(spark, tokenizer_path):
    limits = Limits(tokens=64, segments=3, loss_tokens=40)
    rows = [(i, "ask me " * (i % 4), t, "kept out") for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, ask string, text string, length string").repartition(3)
    packed = pack_examples(docs, tokenizer_path, limits, prompt="ask").toPandas()
    words = WordIds(tokenizer_path)
    for doc_id, ask, text, _ in rows:
        pieces = packed[packed.doc_id == doc_id].sort_values("start")
        want = words.encode(ask) + words.encode(text or "") + b"\1\0\0\0"
        assert b"".join(pieces.token_ids) == want
        assert zlib.crc32(want) == zlib.crc32(b"".join(pieces.token_ids))
        assert pieces.loss_tokens.sum() == len(want) // 4 - len(words.encode(ask)) // 4
    for _, group in packed.sort_values("offset").groupby("sequence_id"):
        assert group.length.sum() <= 64 and len(group) <= 3 and group.loss_tokens.sum() <= 40
        assert group.offset.tolist() == [0, *group.length.cumsum()[:-1]]


def test_the_pipelines_sequences_hold_the_ids(spark, tokenizer_path):
    docs = spark.createDataFrame([(1, "Hello there."), (2, "word " * 3000)], "doc_id long, text string")
    packed = corpus_pipeline.pack(spark, docs, "").toPandas().sort_values("start")
    words = WordIds(tokenizer_path)
    for doc_id, text in docs.collect():
        assert b"".join(packed[packed.doc_id == doc_id].token_ids) == words.encode(text) + b"\1\0\0\0"


def test_little_padding_and_empty_input(spark, tokenizer_path):
    sizes = np.random.default_rng(1).integers(1, 2048, 3000)
    needs = np.stack([sizes, np.ones_like(sizes), sizes], 1).astype(float)
    groups = fill_sequences(needs, np.array([2048.0, 256, 2048]))
    assert sorted(i for g in groups for i in g) == list(range(3000))
    assert sizes.sum() / (2048 * len(groups)) > 0.97
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_examples(empty, tokenizer_path).count() == 0
