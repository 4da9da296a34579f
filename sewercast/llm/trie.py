"""A compact trie of word triples, pairs and single words, kept as one block of bytes.

Each level lists the last words of its n-grams, grouped by context, and where
each context's group begins.  Both are increasing sequences in Elias-Fano
form: words are numbered, and a word's number counts from its context's base,
the last value of the group before.  To find a word, the successor of its
number above that base is searched.  Log probabilities and back-offs take one
byte each.

Words are 32-bit keys.  The trie of a shard holds all triples whose middle
word belongs to the shard, so every context of these triples is whole.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

DISCOUNT = 0.75
TABLE_KEYS = 1 << 20


def encoded(values: np.ndarray) -> tuple[dict[str, np.ndarray], int]:
    """An increasing sequence of integers: low bits packed, high bits in unary; and the number of low bits."""
    values = values.astype(np.uint64)
    size = len(values)
    low_bits = max(0, int(values[-1] // size).bit_length() - 1) if size else 0
    bits = np.empty((size, low_bits), np.uint8)
    for i in range(low_bits):
        bits[:, i] = (values >> np.uint64(i)) & np.uint64(1)
    low = np.packbits(bits.ravel(), bitorder="little")
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
    high = np.zeros(int(ones[-1]) + 1 if size else 0, np.uint8)
    high[ones] = 1
    return {"low": low, "high": np.packbits(high, bitorder="little")}, low_bits


def decoded(low: np.ndarray, high: np.ndarray, low_bits: int, size: int) -> np.ndarray:
    """The sequence that ``encoded`` was given."""
    values = (np.flatnonzero(np.unpackbits(high, bitorder="little"))[:size] - np.arange(size)) << low_bits
    at = np.arange(size) * low_bits
    # Eight bytes from the first one touched hold all low bits, as there are at most 56.
    cells, first = np.r_[low, np.zeros(8, np.uint8)], at >> 3
    part = np.zeros(size, np.uint64)
    for i in range((low_bits + 14) // 8 if low_bits else 0):
        part |= cells[first + i].astype(np.uint64) << np.uint64(8 * i)
    return values + ((part >> (at & 7).astype(np.uint64)) & np.uint64((1 << low_bits) - 1)).astype(np.int64)


def quantised(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-byte codes of log10 ``chances`` and the values they stand for, the means of equally filled bins."""
    values = np.log10(np.maximum(chances, 1e-30))
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(256)
    edges = np.quantile(values, np.linspace(0, 1, 257)[1:-1])
    codes = np.searchsorted(edges, values)
    return codes.astype(np.uint8), np.bincount(codes, values, 256) / np.maximum(np.bincount(codes, minlength=256), 1)


def write_trie(middle: np.ndarray, first: np.ndarray, last: np.ndarray, counts: np.ndarray,
               single: Callable[[np.ndarray], np.ndarray]) -> bytes:
    """The trie of distinct triples, sorted by middle, first and last word; ``single`` gives the chance of a word alone.

    Probabilities are interpolated Kneser-Ney: triples count as often as they
    occur, pairs by the number of different words before them.
    """
    symbols = np.unique(np.concatenate([middle, first, last]))
    size = max(len(symbols), 1)
    new_head = np.r_[True, np.diff(middle) != 0][:len(middle)]
    new_pair = new_head | np.r_[True, np.diff(first) != 0][:len(first)]
    heads, head = middle[new_head], new_head.cumsum() - 1
    pairs, pair = head[new_pair] * size + np.searchsorted(symbols, first[new_pair]), new_pair.cumsum() - 1
    word = np.searchsorted(symbols, last)
    after, place = np.unique(head * size + word, return_inverse=True)
    before = np.bincount(place, minlength=len(after))
    owner = after // size
    total = np.bincount(owner, before, len(heads))
    head_rest = DISCOUNT * np.bincount(owner, minlength=len(heads)) / np.maximum(total, 1)
    shorter = (before - DISCOUNT) / total[owner] + head_rest[owner] * single(symbols[after % size])
    total = np.bincount(pair, counts, len(pairs))
    pair_rest = DISCOUNT * np.bincount(pair, minlength=len(pairs)) / np.maximum(total, 1)
    longer = (counts - DISCOUNT) / total[pair] + pair_rest[pair] * shorter[place]

    arrays: dict[str, np.ndarray] = {"symbols": symbols}
    about: dict[str, tuple[int, int]] = {}
    levels = {"heads": (np.zeros(len(heads), int), np.searchsorted(symbols, heads), 1), "after": (owner, after % size, len(heads)),
              "pairs": (pairs // size, pairs % size, len(heads)), "triples": (pair, word, len(pairs))}
    for name, (context, number, contexts) in levels.items():
        begins = np.searchsorted(context, np.arange(contexts + 1))
        ends = np.where(begins[1:] > begins[:-1], np.r_[number, 0][begins[1:] - 1] + 1, 0)
        base = np.r_[0, ends.cumsum()[:-1]]
        for part, values in (("begins", begins), ("codes", base[context] + number + 1)):
            found, low_bits = encoded(values)
            arrays |= {f"{name}.{part}.{k}": v for k, v in found.items()}
            about[f"{name}.{part}"] = (low_bits, len(values))
    for name, values in (("after", shorter), ("triples", longer), ("heads.rest", head_rest), ("pairs.rest", pair_rest)):
        arrays[name], arrays[f"{name}.values"] = quantised(values)
    index, offset = {}, 0
    for name, array in arrays.items():
        index[name] = (array.dtype.str, offset, len(array))
        offset += -(-array.nbytes // 8) * 8
    head_bytes = json.dumps({"levels": about, "arrays": index}).encode()
    head_bytes += b" " * (-len(head_bytes) % 8)
    return b"".join([len(head_bytes).to_bytes(8, "little"), head_bytes,
                     *[part for a in arrays.values() for part in (a.tobytes(), bytes(-a.nbytes % 8))]])


class WordTrie:
    """A trie opened for queries; without ``data`` it knows no n-gram."""

    def __init__(self, data: bytes | None, single: Callable[[np.ndarray], np.ndarray]):
        self.single = single
        self.arrays: dict[str, np.ndarray] = {}
        if data is None:
            return
        size = int.from_bytes(data[:8], "little")
        about = json.loads(data[8:8 + size])
        self.arrays = {name: np.frombuffer(data, kind, count, 8 + size + offset) for name, (kind, offset, count) in about["arrays"].items()}
        self.sequences = {name: decoded(self.arrays[f"{name}.low"], self.arrays[f"{name}.high"], *sizes) for name, sizes in about["levels"].items()}
        # Commoner words have lower keys, and most are found in a table.
        symbols = self.arrays["symbols"]
        low = symbols[:np.searchsorted(symbols, TABLE_KEYS)]
        self.table = np.full(int(low[-1]) + 1 if len(low) else 0, -1)
        self.table[low] = np.arange(len(low))

    def _find(self, level: str, context: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Nodes of the words ``number`` after ``context``; -1 if there is none."""
        begins, codes = self.sequences[f"{level}.begins"], self.sequences[f"{level}.codes"]
        low = begins[context]
        wanted = np.where(low > 0, codes[low - 1], 0) + number + 1
        node = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        hit = (context >= 0) & (number >= 0) & (node < begins[context + 1]) & (codes[node] == wanted)
        return np.where(hit, node, -1)

    def _logs(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Log10 values at ``nodes``, 0 where there is none."""
        return np.where(nodes >= 0, self.arrays[f"{name}.values"][self.arrays[name][nodes]], 0.0)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        symbols, numbers = self.arrays["symbols"], np.full(len(keys), -1)
        short = keys < len(self.table)
        numbers[short] = self.table[keys[short]]
        others = keys[~short]
        at = np.minimum(np.searchsorted(symbols, others), len(symbols) - 1)
        numbers[~short] = np.where(symbols[at] == others, at, -1)
        return numbers

    def chances(self, middle: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word ``last`` after the words ``first`` and ``middle``, and the share left to the word alone.

        Where ``single`` gave 0 for a word, its full probability is the first
        number plus the second times the word's own.
        """
        if not self.arrays or not len(self.arrays["symbols"]):
            return self.single(last), np.ones(len(last))
        word = self._numbers(last)
        starts = np.flatnonzero(np.r_[True, np.diff(middle) != 0][:len(middle)])  # equal middle words often follow each other
        head = np.repeat(self._find("heads", np.zeros(len(starts), int), self._numbers(middle[starts])), np.diff(np.r_[starts, len(middle)]))
        pair = self._find("pairs", head, self._numbers(first))
        triple = self._find("triples", pair, word)
        head_rest, pair_rest = 10 ** self._logs("heads.rest", head), 10 ** self._logs("pairs.rest", pair)
        found = 10 ** self._logs("triples", triple)
        new = np.flatnonzero(triple < 0)
        after = self._find("after", head[new], word[new])
        found[new] = pair_rest[new] * np.where(after >= 0, 10 ** self._logs("after", after), head_rest[new] * self.single(last[new]))
        return found, pair_rest * head_rest

    def log_probabilities(self, middle: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Log10 probability of each word ``last`` after the words ``first`` and ``middle``."""
        return np.log10(self.chances(middle, first, last)[0])
