"""Whole texts to token ids with public tokenizer files, encoding each distinct word once.

A tokenizer stays loaded in its Python worker; the ids of words are kept for
one task only. Texts are cut into units: a run of white space with the characters up to the
next space. Neither kind of tokenizer here ever joins a character with a space
behind it into one token, so units can be encoded alone, and their ids strung
together are those of the whole text. Where a tokenizer also keeps letters apart
from a mark behind them, units end there too, and a word is the same unit with and without it.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from clickscope.llm.text import blocks

END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 21
KEPT_UNITS = 200_000  # about 40 MB with their ids
_JOINED = 64  # units encoded in one call; a call costs as much as a few words


def _file(path: str | None, name: str) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(path: str | None = None) -> str:
    """A tokenizer's definition, read once by the driver; by default ``$TOKENIZER_DIR``'s byte-level BPE."""
    return _file(path, TOKENIZER_FILE).decode()


def piece_model(path: str | None = None) -> bytes:
    """A piece model, read once by the driver; by default ``$TOKENIZER_DIR``'s BPE with byte fallback."""
    return _file(path, PIECES_FILE)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer: ids of each of several strings, and the bytes that every id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    first: np.ndarray
    size: np.ndarray
    data: np.ndarray
    marks: str = ""  # ASCII marks that never share a token with a letter before them

    @classmethod
    def of(cls, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], marks: str = "") -> Vocabulary:
        size = np.array([len(t) for t in tokens], np.int64)
        return cls(encode, np.cumsum(size) - size, size, np.frombuffer(b"".join(tokens), np.uint8), marks)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, end to end."""
        return self.data[ragged(self.first[ids], self.size[ids])]


def ragged(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Indices first, first + 1, ... of each run, end to end."""
    return np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count) - count), count)


@functools.lru_cache(maxsize=2)
def byte_level(definition: str, spell_special: bool = False) -> Vocabulary:
    """A byte-level BPE. A special token's string inside a text gives that
    token's id, as the tokenizers library does by default, or with
    ``spell_special`` the ids of its letters."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = spell_special
    # Byte-level vocabularies write the bytes that have no visible character as those from 256 on.
    seen = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(seen))}
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = sorted(tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda item: item[1])
    tokens = [w.encode() if w in special else bytes(map(byte_of.__getitem__, w)) for w, _ in words]
    return Vocabulary.of(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], tokens,
                         _marks(tokenizer, special))


def _marks(tokenizer, special: set[str]) -> str:
    """Marks that the tokenizer splits from a letter before them, without those that follow a letter in a special token."""
    if tokenizer.pre_tokenizer is None:
        return ""
    apart = [m for m in ".,;:!?" if len(tokenizer.pre_tokenizer.pre_tokenize_str(f"a{m}a")) > 1
             and tokenizer.pre_tokenizer.pre_tokenize_str(f"a{m}a")[0][1] == (0, 1)]
    return "".join(m for m in apart if not any(re.search(f"[A-Za-z]{re.escape(m)}", token) for token in special))


@functools.lru_cache(maxsize=1)
def pieces(model: bytes) -> Vocabulary:
    """A piece BPE that puts a space before each text. The strings given to ``encode`` begin with that space."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(p[3:-1], 16)]) if processor.is_byte(k) else p.replace("▁", " ").encode()
              for k, p in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]
    space = [processor.piece_to_id("▁")]  # of an empty text the processor would make nothing
    return Vocabulary.of(lambda texts: [found or space for found in processor.encode([t[1:] for t in texts], num_threads=1)], tokens)


def _cuts(data: np.ndarray, marks: str = "") -> np.ndarray:
    """Spaces that follow anything but white space, and ``marks`` that follow an ASCII letter."""
    if marks:
        wanted = np.zeros(256, bool)
        wanted[list(marks.encode())] = True
        at = np.flatnonzero(wanted[data[1:]]) + 1
        letter = (data[at - 1] | 0x20) - np.uint8(ord("a")) < 26
        return np.sort(np.concatenate((_cuts(data), at[letter])))
    at = np.flatnonzero(data == 0x20)
    at = at[at > 0]
    one = data[at - 1]
    white = one <= 0x20
    wide = np.flatnonzero(one >= 0x80)  # white space beyond ASCII takes two or three bytes
    if len(wide):
        one, two, three = one[wide], data[at[wide] - 2], data[at[wide] - 3]
        white[wide] = (((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) | ((three == 0xE1) & (two == 0x9A) & (one == 0x80))
                       | ((three == 0xE2) & (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9) | (one == 0xAF)))
                       | ((three == 0xE2) & (two == 0x81) & (one == 0x9F)) | ((three == 0xE3) & (two == 0x80) & (one == 0x80)))
    return at[~white]


def encode_units(vocabulary: Vocabulary, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all units end to end, and how many each unit has."""
    count = np.zeros(len(units), np.int64)
    size = np.fromiter(map(len, units), np.int64, len(units))
    start = np.cumsum(size) - size
    joined = np.zeros(int(size.sum()) + 1, bool)  # where a unit may follow the one before it in one string
    joined[_cuts(np.frombuffer(b"".join(units), np.uint8), vocabulary.marks)] = True
    fresh = ~joined[start]
    fresh[::_JOINED] = True
    groups = np.flatnonzero(fresh)
    texts = [b"".join(units[a:b]).decode() for a, b in zip(groups, np.append(groups[1:], len(units)), strict=True)]
    found = vocabulary.encode(texts)
    ids = np.fromiter(chain.from_iterable(found), np.int64, sum(map(len, found)))
    ends = np.cumsum(vocabulary.size[ids])
    last = np.searchsorted(ends, start + size)
    if len(units) and last[-1] < len(ends) and (ends[last] == start + size).all() and ends[-1] == start[-1] + size[-1]:
        count[:] = np.diff(last, prepend=-1)
        return ids, count
    # Some unit changes when it is encoded: take each alone.
    if len(units) > 1:
        half = len(units) // 2
        left, right = encode_units(vocabulary, units[:half]), encode_units(vocabulary, units[half:])
        return np.concatenate((left[0], right[0])), np.concatenate((left[1], right[1]))
    return ids, np.full(len(units), len(ids), np.int64)


class Units:
    """Numbers the distinct units of texts, forgetting all once there are more than ``keep``. Units also end before ``marks``."""

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None], keep: int = KEPT_UNITS, marks: str = ""):
        self.learn, self.forget, self.keep, self.marks = learn, forget, keep, marks
        self.known: dict[bytes, int] = {}

    def of(self, texts: pa.Array, lead: bytes = b"") -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, numbers of all units in order, bounds of the texts) for runs of texts; ``lead`` goes before every text."""
        for first, data, offsets in blocks(texts, BLOCK_BYTES):
            if lead:
                data = np.insert(data, np.repeat(offsets[:-1], len(lead)), np.tile(np.frombuffer(lead, np.uint8), len(offsets) - 1))
                offsets = offsets + len(lead) * np.arange(len(offsets))
            begins = np.zeros(len(data) + 1, bool)
            begins[_cuts(data, self.marks)] = True
            begins[offsets] = True
            start = np.flatnonzero(begins)
            units = pa.Array.from_buffers(pa.binary(), len(start) - 1, [None, pa.py_buffer(start.astype(np.int32)), pa.py_buffer(data)])
            units = units.dictionary_encode()
            if len(self.known) > self.keep:
                self.known = {}
                self.forget()
            own = units.dictionary.to_numpy(zero_copy_only=False).tolist()
            found = list(map(self.known.get, own))
            new = [k for k, number in enumerate(found) if number is None]
            if new:
                for number, k in enumerate(new, len(self.known)):
                    self.known[own[k]] = found[k] = number
                self.learn([own[k] for k in new])
            numbers = np.array(found, np.int64)
            yield first, numbers[units.indices.to_numpy()], np.searchsorted(start, offsets)


class TextEncoder:
    """Encodes texts as the tokenizer would, each closed by END_ID. Lives as long as one task."""

    def __init__(self, definition: str, keep: int = KEPT_UNITS):
        self.vocabulary = byte_level(definition)
        self.units = Units(self._learn, self._forget, keep, self.vocabulary.marks)
        self._forget()

    def _forget(self) -> None:
        self.ids, self.first, self.count = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, units: list[bytes]) -> None:
        ids, count = encode_units(self.vocabulary, units)
        self.first = np.concatenate((self.first, len(self.ids) + np.cumsum(count) - count))
        self.count = np.concatenate((self.count, count))
        self.ids = np.concatenate((self.ids, ids.astype(np.uint32)))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, all ids, bounds of the texts) for runs of texts. NULL counts as empty."""
        for first, numbers, bounds in self.units.of(texts):
            count = self.count[numbers]
            at = np.concatenate(([0], np.cumsum(count)))[bounds]
            ids = np.full(int(at[-1]) + len(bounds) - 1, END_ID, np.uint32)
            ends = np.arange(len(bounds)) + at
            own = np.ones(len(ids), bool)
            own[ends[1:] - 1] = False
            ids[own] = self.ids[ragged(self.first[numbers], count)]
            yield first, ids, ends
