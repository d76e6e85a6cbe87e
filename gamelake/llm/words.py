"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

The functions work on the UTF-8 buffer of an Arrow string array, so a batch of
texts costs a fixed number of array passes and no Python object per word.
A-Z count as a-z everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the memory of a Python worker.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z")) & (_BYTES < 128) | (_BYTES >= 128)
_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)

#: What a run of equal, non-zero classes is: a word of letters and digits, ...
ALPHANUMERIC = (_LETTER | _DIGIT).astype(np.uint8)
#: ... anything between white space, ...
NON_SPACE = (~_SPACE).astype(np.uint8)
#: ... letters alone, ...
LETTERS = _LETTER.astype(np.uint8)
#: ... or words and runs of punctuation as tokens of their own.
TOKENS = np.where(_LETTER | _DIGIT, 1, np.where(_SPACE, 0, 2)).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_EXACT = mix(_BYTES.astype(np.uint64) + np.uint64(1))
#: One odd factor for each place of an n-gram.
PLACE = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)

class _Powers:
    """Powers 0..n of the base and of its inverse, modulo 2**64, kept between calls but never sent along with a job."""

    def __init__(self) -> None:
        self.made = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __reduce__(self) -> tuple:
        return _Powers, ()

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.made[0]) <= n:
            steps = [np.full(max(n, SLICE_BYTES) + 1, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))]
            for x in steps:
                x[0] = 1
            self.made = (np.cumprod(steps[0]), np.cumprod(steps[1]))
        return self.made


_powers = _Powers()


class Words(NamedTuple):
    """``hash`` and ``text`` (index in the array) have an entry for each word;
    ``first`` has the place of each text's first word, and the total at its end;
    ``start`` and ``end`` are byte places in the array's joined texts;
    ``sums`` holds running sums from which any span's hash follows."""

    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between the given places; equal for equal bytes."""
        return mix((self.sums[end] - self.sums[start]) * _powers.upto(len(self.sums))[1][start])

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes."""
        return self.spans(self.start, np.minimum(self.end, self.start + size))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of an array and the places where its texts begin and end. Null: empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def exact_sums(data: np.ndarray) -> np.ndarray:
    """Running sums as in :class:`Words`, but with A-Z told from a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = _EXACT[data]
    sums[1:] *= _powers.upto(len(data) + 1)[0][: len(data)]
    np.cumsum(sums[1:], out=sums[1:])
    return sums


def split_words(texts: pa.Array, classes: np.ndarray) -> Words:
    """Every maximal run of bytes of one non-zero class; runs end with their text."""
    data, offsets = text_buffer(texts)
    n = len(data)
    kinds = classes[data]
    edge = np.ones(n + 1, bool)
    edge[1:n] = kinds[1:] != kinds[:-1]
    edge[offsets] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    real = kinds[start] != 0
    start, end = start[real], end[real]
    sums = np.zeros(n + 1, np.uint64)
    sums[1:] = _VALUE[data]
    sums[1:] *= _powers.upto(n + 1)[0][:n]
    np.cumsum(sums[1:], out=sums[1:])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(first))
    words = Words(start, text, first, start, end, sums)
    return words._replace(hash=words.spans(start, end))


def gram_hashes(words: Words, places: tuple[int, ...], hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of each combination of words at the given distances, such as
    (0, 1) for pairs and (0, 2) for pairs that skip a word."""
    hashes = words.hash if hashes is None else hashes
    n = max(0, len(hashes) - places[-1])
    inside = words.text[:n] == words.text[places[-1] :][:n]
    code = np.full(n, PLACE[32 + len(places) + places[-1]], np.uint64)
    for i in places:
        code += hashes[i : i + n] * PLACE[i]
    return mix(code[inside]), words.text[:n][inside]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """The array in parts of about ``size`` bytes, each of whole texts, with its first index."""
    ends = text_buffer(texts)[1][1:]
    at = 0
    while at < len(texts):
        upto = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right"))
        upto = max(at + 1, upto)
        yield at, texts.slice(at, upto - at)
        at = upto
