"""Packing tokenized examples into fixed-length training sequences.

Each example needs three things of a sequence: tokens, a segment, and tokens
that bear loss.  A sequence is filled with the example whose needs have the
largest dot product with what the sequence has left, until none fits
(vector bin packing).  Every task packs the examples it has tokenized, so no
token is shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sewercast.llm.common import read_table

END_OF_TEXT = 1
CACHED_WORDS = 600_000
WINDOW = 4096
OUT_SCHEMA = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, "
              "loss_tokens long, sequence_id long, offset long")
# A single space between two visible characters always starts a new token.
CUT = re.compile(r"(?<=\S) (?=\S)")
LONG_TEXT = 1 << 20
LONG_PIECE = 1000
# How byte-level tokenizers of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def fast_encoder(path: str):
    """The tokenizer file's byte-level merges as a ``tiktoken`` encoding, which splits words several times faster.

    ``None`` if the file's ids don't follow its order of merges, on which
    that library relies.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    vocabulary, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(vocabulary.get(a + b) != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    # Byte-level vocabularies write printable Latin-1 bytes as themselves and the rest as characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)
             and i < 256 + len(merges)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class WordIds(dict):
    """Token ids (little-endian 32-bit) by piece of text, filled as pieces come up."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast = fast_encoder(path)

    def __missing__(self, piece: str) -> bytes:
        if self.fast and len(piece) < LONG_PIECE and not any(t in piece for t in self.special):
            found = self.fast.encode_ordinary(piece)
        else:
            found = self.tokenizer.encode(piece, add_special_tokens=False).ids
        ids = np.array(found, "<u4").tobytes()
        if len(self) < CACHED_WORDS and len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, joined from its pieces between single spaces."""
        if len(text) > LONG_TEXT and (cut := CUT.search(text, LONG_TEXT // 2)):
            parts, start = [], 0
            while cut:
                parts.append(self.encode(text[start:cut.start()]))
                start = cut.start()
                cut = CUT.search(text, start + LONG_TEXT // 2)
            return b"".join([*parts, self.encode(text[start:])])
        if re.search(r"\s ", text):
            cuts = [m.start() for m in CUT.finditer(text)]
            pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]
        else:
            first, *rest = text.split(" ")
            pieces = [first, *[" " + piece for piece in rest]]
        return b"".join([self[piece] for piece in pieces])


_words: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's tokenizer and its cache, kept between tasks."""
    if path not in _words:
        _words[path] = WordIds(path)
    return _words[path]


def fill_sequences(needs: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Rows of ``needs`` (tokens, segments, loss tokens) in groups that stay within ``limits``."""
    share = needs / limits
    left_over = np.argsort(-share[:, 0], kind="stable")
    groups = []
    while len(left_over):
        open_rows = share[left_over]
        free = np.ones(len(limits))
        taken = []
        alive = np.ones(len(left_over), bool)
        while True:
            fits = alive & (open_rows <= free + 1e-9).all(axis=1)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, open_rows @ free, -1.0)))
            taken.append(best)
            alive[best] = False
            free -= open_rows[best]
        groups.append(left_over[taken].tolist())
        left_over = left_over[alive]
    return groups


def _pack_task(batches: Iterator[pa.RecordBatch], path: str, limits: Limits) -> Iterator[pa.RecordBatch]:
    words = word_ids(path)
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    bounds = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    step = min(limits.tokens, limits.loss_tokens)
    sequence = TaskContext.get().partitionId() << 33
    waiting: list[tuple] = []
    fields = ["doc_id", "start", "length", "token_ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def flush(last: bool) -> Iterator[pa.RecordBatch]:
        nonlocal sequence, waiting
        needs = np.array([(p[2], 1, p[5]) for p in waiting], float).reshape(-1, 3)
        rows, back = [], []
        for group in fill_sequences(needs, bounds):
            if not last and needs[group, 0].sum() < 0.98 * limits.tokens and len(group) < limits.segments:
                back += [waiting[i] for i in group]  # waits for better company
                continue
            offset = 0
            for i in group:
                rows.append((*waiting[i], sequence, offset))
                offset += waiting[i][2]
            sequence += 1
        if len(back) > WINDOW // 2:  # nothing that comes later fits these better
            waiting = back
            yield from flush(True)
            back = []
        waiting = back
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], fields)

    for batch in batches:
        ids, prompts, texts = (batch.column(i) for i in range(3))
        for doc_id, prompt, text in zip(ids.to_pylist(), prompts, texts, strict=True):
            unpaid = words.encode(prompt.as_py() or "")
            data = unpaid + words.encode(text.as_py() or "") + end
            total, free = len(data) // 4, len(unpaid) // 4
            for start in range(0, total, step):
                length = min(step, total - start)
                loss = max(0, start + length - max(start, free))
                waiting.append((doc_id, start, length, data[4 * start:4 * (start + length)], total, loss))
                if len(waiting) >= WINDOW:
                    yield from flush(False)
    yield from flush(True)


def pack_examples(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(),
                  prompt: str | None = None) -> DataFrame:
    """Pieces of all examples with their sequence and offset.

    An example is its ``text``, after the text of the ``prompt`` column if one
    is named, and an end-of-text id; prompt tokens bear no loss.  Examples
    longer than a sequence are cut.  Null and empty texts leave the end id
    alone.  Repeated rows are packed as often as they come, and other columns
    are ignored.  ``token_ids`` holds little-endian 32-bit ids.
    """
    chosen = docs.select(F.col("doc_id").cast("long"),
                         (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"), "text")
    return chosen.mapInArrow(lambda batches: _pack_task(batches, tokenizer_path, limits), OUT_SCHEMA)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum in place of the ids."""
    return pack_examples(read_table(spark, table_dir, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "loss_tokens")
