"""Sort all suffixes of a large byte text by induction, with queues that move to disk.

Induced sorting sorts only the suffixes where the text stops falling and starts to
rise. All others follow in two scans: a suffix's place follows from that of the
suffix one position later. The scans keep a queue for each first character. Queues
hold suffixes in their final order, so each is written and read once, from front to
back, and what exceeds the memory limit lies in a temporary file.
"""

from __future__ import annotations

import tempfile

import numpy as np

from starmart.llm.hashing import span_hashes

#: Character values: 0 separates texts, bytes follow from 1.
CHARACTERS = 257
#: Positions in a text of less than 2 GB.
PLACE = np.int32


class SpillQueue:
    """Arrays of positions, first in, first out; beyond ``limit`` entries they wait in a file."""

    def __init__(self, limit: int):
        self.limit, self.held, self.count, self.file, self.read = limit, [], 0, None, 0

    def push(self, positions: np.ndarray) -> None:
        if len(positions):
            self.held.append(positions)
            self.count += len(positions)
        if self.count > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            for part in self.held:
                self.file.write(part.astype(PLACE).tobytes())
            self.held, self.count = [], 0

    def pop(self) -> np.ndarray | None:
        """The next positions in order, or None when the queue is empty."""
        if self.file:
            self.file.seek(self.read)
            raw = self.file.read(4 * self.limit)
            if raw:
                self.read += len(raw)
                return np.frombuffer(raw, PLACE)
        if not self.held:
            return None
        held, self.held, self.count = self.held, [], 0
        return np.concatenate(held)


def push_by_character(queues: list[SpillQueue], characters: np.ndarray, positions: np.ndarray) -> None:
    order = np.argsort(characters, kind="stable")
    characters, positions = characters[order], positions[order]
    edges = np.flatnonzero(np.diff(characters)) + 1
    starts = np.concatenate([[0], edges]).astype(int)
    for start, end in zip(starts, [*edges, len(positions)], strict=True):
        if end > start:
            queues[characters[start]].push(positions[start:end])


def induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, limit: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """From the sorted seeds, the falling and the rising suffixes of each first character, in order."""
    bounds = np.searchsorted(text[seeds], np.arange(CHARACTERS + 1))
    queues = [SpillQueue(limit) for _ in range(CHARACTERS)]
    falling = []

    def before(positions: np.ndarray, wanted: bool) -> tuple[np.ndarray, np.ndarray]:
        earlier = positions[positions > 0] - 1
        earlier = earlier[rising[earlier] == wanted]
        return text[earlier], earlier

    for character in range(CHARACTERS):
        done = []
        while (part := queues[character].pop()) is not None:
            done.append(part)
            push_by_character(queues, *before(part, False))
        falling.append(np.concatenate([np.zeros(0, PLACE), *done]))
        push_by_character(queues, *before(seeds[bounds[character] : bounds[character + 1]], False))
    queues = [SpillQueue(limit) for _ in range(CHARACTERS)]
    climbing = [np.zeros(0, PLACE)] * CHARACTERS
    for character in reversed(range(CHARACTERS)):
        done = []
        while (part := queues[character].pop()) is not None:
            done.append(part)
            push_by_character(queues, *before(part, True))
        if character == 0:
            done.append(np.array([len(text) - 1], PLACE))  # the end comes before all others and follows from none
        climbing[character] = np.concatenate([np.zeros(0, PLACE), *done])[::-1]
        push_by_character(queues, *before(falling[character][::-1], True))
    return falling, climbing


def sorted_suffixes(text: np.ndarray, depth: int, limit: int = 1 << 20) -> np.ndarray:
    """Start positions of all suffixes of ``text``, in an order that is right for their first ``depth`` characters.

    ``text`` holds character values below 257 and ends with its only final 0.
    """
    if len(text) < 2:
        return np.arange(len(text))
    # A suffix rises if the next different character is larger; the end counts as rising.
    change = np.flatnonzero(text[1:] != text[:-1])
    lengths = np.diff(np.concatenate([[-1], change, [len(text) - 1]]))
    rising = np.repeat(np.concatenate([text[change + 1] > text[change], [True]]), lengths)
    turns = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(PLACE)
    if not len(turns):
        turns = np.array([len(text) - 1], PLACE)
    # Sorting from unsorted turns orders the stretches from turn to turn; equal stretches get one name.
    falling, climbing = induce(text, rising, turns[np.argsort(text[turns], kind="stable")], limit)
    number = np.full(len(text), -1, PLACE)
    number[turns] = np.arange(len(turns))
    order = number[np.concatenate(climbing)]
    order = order[order >= 0]
    sizes = np.diff(np.append(turns, len(text)))
    marks = span_hashes(text.astype(np.uint8), turns, sizes) + text[np.minimum(turns + sizes, len(text) - 1)].astype(np.uint64)
    names = np.empty(len(turns), np.int64)
    names[order] = np.cumsum(np.concatenate([[0], marks[order][1:] != marks[order][:-1]]))
    step = 1
    while step <= depth and names.max() + 1 < len(names):  # each stretch has a character at least
        later = np.concatenate([names[step:], np.full(min(step, len(names)), -1)])[: len(names)]
        order = np.lexsort((later, names))
        new = (names[order][1:] != names[order][:-1]) | (later[order][1:] != later[order][:-1])
        names[order] = np.cumsum(np.concatenate([[0], new]))
        step *= 2
    falling, climbing = induce(text, rising, turns[np.argsort(names, kind="stable")], limit)
    return np.concatenate([part for pair in zip(falling, climbing, strict=True) for part in pair])
