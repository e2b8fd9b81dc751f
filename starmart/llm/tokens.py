"""Encode whole texts with a public tokenizer, encoding each distinct piece only once.

Byte-level and word-level BPE never merge across the white space between words,
nor across punctuation beside letters, so a text's ids are the ids of its pieces
in order. A worker keeps the ids of the pieces it has seen, found again by hash,
and hands only new pieces to the tokenizer. Texts with contractions, rarer scripts,
symbols beyond ASCII or the tokenizer's own added tokens are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa

from starmart.llm.hashing import HashIndex, blocks, span_hashes, text_buffer

SPACE, WORD, MARK, OTHER = range(4)


def byte_kinds() -> np.ndarray:
    """The kind of each UTF-8 byte; OTHER where a text must be encoded whole."""
    kinds = np.full(256, OTHER, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    kinds[33:127] = MARK
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first) : ord(last) + 1] = WORD
    kinds[ord("'")] = OTHER
    kinds[0x80:0xC0] = WORD  # within a letter
    kinds[0xC3:0xCA] = WORD  # first bytes of Latin letters
    kinds[0xD0:0xD2] = WORD  # first bytes of Cyrillic letters
    return kinds


KINDS = byte_kinds()
#: Bytes of the multiplication and division signs, which lie among the Latin letters.
SIGNS = (0xC3, (0x97, 0xB7))


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def batches_of(items: list, size: int):
    for first in range(0, len(items), size):
        yield items[first : first + size]


class TextEncoder:
    """Token ids of texts, as ``Tokenizer.encode(text, add_special_tokens=False)`` gives them.

    ``max_pieces`` bounds the pieces remembered; beyond it the memory starts afresh.
    """

    def __init__(self, path: str, max_pieces: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.keeps_space = spec["model"].get("end_of_word_suffix") != "</w>"
        self.added = [token["content"].encode() for token in spec.get("added_tokens", [])]
        self.max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self.known = HashIndex()
        self.ids = np.zeros(1 << 16, np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces, in their order."""
        for some in batches_of(pieces, 20_000):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[self.starts[-1] : ends[-1]] = [i for ids in encoded for i in ids]
            self.starts = np.concatenate([self.starts, ends])

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and lengths of the pieces of texts without OTHER bytes."""
        kinds = KINDS[data]
        begins = np.ones(len(data) + 1, bool)
        begins[1:-1] = kinds[1:] != kinds[:-1]
        texts = offsets[offsets < len(data)]
        begins[texts] = True
        if self.keeps_space:
            # White space before a word: its last character stands alone, or joins the word if it is a space.
            after = np.flatnonzero(begins[:-1] & (kinds != SPACE))
            inner = np.zeros(len(data) + 1, bool)
            inner[texts] = True
            after = after[(after > 0) & ~inner[after]]
            after = after[kinds[after - 1] == SPACE]
            begins[after - 1] = True
            begins[after[data[after - 1] == 32]] = False
        bounds = np.flatnonzero(begins)
        starts, lengths = bounds[:-1], np.diff(bounds)
        if not self.keeps_space:
            words = kinds[starts] != SPACE
            starts, lengths = starts[words], lengths[words]
        return starts, lengths

    def _whole(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts cannot be cut into pieces by their bytes."""
        odd = KINDS[data] == OTHER
        odd[:-1] |= (data[:-1] == SIGNS[0]) & np.isin(data[1:], SIGNS[1])
        rows = np.zeros(len(offsets) - 1, bool)
        rows[np.searchsorted(offsets, np.flatnonzero(odd), "right") - 1] = True
        raw = data.tobytes()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                rows[np.searchsorted(offsets, at, "right") - 1] = True
                at = raw.find(token, at + 1)
        return rows

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text starts in it (with the end as last entry)."""
        data, offsets = text_buffer(texts)
        parts, counts = [np.zeros(0, self.ids.dtype)], [np.zeros(1, np.int64)]
        for first, last in blocks(offsets):
            ids, lengths = self._encode(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            parts.append(ids)
            counts.append(lengths)
        return np.concatenate(parts), np.cumsum(np.concatenate(counts))

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.known.size > self.max_pieces:
            self._forget()
        whole = self._whole(data, offsets) if len(data) else np.zeros(len(offsets) - 1, bool)
        starts, lengths = self._pieces(data, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1
        if whole.any():
            cut = ~whole[rows]
            starts, lengths, rows = starts[cut], lengths[cut], rows[cut]
        hashes = span_hashes(data, starts, lengths)
        numbers = self.known.find(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            distinct, at = np.unique(hashes[new], return_index=True)
            at = new[at]
            raw = data.tobytes()
            self._learn([raw[s : s + n].decode() for s, n in zip(starts[at].tolist(), lengths[at].tolist(), strict=True)])
            self.known.add(distinct)
            numbers[new] = self.known.find(hashes[new])
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(total)]
        counts = np.bincount(rows, sizes, len(offsets) - 1).astype(np.int64)
        if whole.any():
            raw = data.tobytes()
            at = np.flatnonzero(whole)
            found = self.tokenizer.encode_batch_fast(
                [raw[offsets[row] : offsets[row + 1]].decode() for row in at], add_special_tokens=False
            )
            cuts = np.cumsum(counts)
            pieces = np.split(ids, cuts[at])
            merged = [part for piece, e in zip(pieces, found, strict=False) for part in (piece, np.array(e.ids, ids.dtype))]
            ids = np.concatenate([*merged, pieces[-1]])
            counts[at] = [len(e.ids) for e in found]
        return ids, counts


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and worker process."""
    return TextEncoder(path)
