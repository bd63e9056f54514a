"""Vectorised word hashing over Arrow string columns.

A column of texts is read straight from its Arrow buffers: bytes are
classified by a lookup table, words are the maximal runs of word bytes, and a
word's hash is a polynomial of its bytes modulo 2**64 followed by a mixer.
Because a rule is a table over bytes, A-Z can be folded to a-z in the same
step, and every byte of 0x80 or more can count as a letter, so that texts in
any language keep their words whole.

The hash of a word depends on its bytes alone, so that it means the same on
every executor. Two different words share a 64-bit hash with a chance of about
one in 10**19; results that rest on equal hashes carry that risk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
BLOCK_BYTES = 1 << 15
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.multiply.accumulate(out, dtype=U64)


class WordRule:
    """Which bytes belong to words, and whether A-Z read as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.is_word = bytes(b not in separators for b in range(256))
        self.folded = bytes(b + 32 if fold_case and 65 <= b <= 90 else b for b in range(256))
        self._grow(2 * BLOCK_BYTES)

    def _grow(self, n: int) -> None:
        self.up, self.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end byte of each word of the joined texts that begin at ``offsets``."""
        inside = np.frombuffer(data.tobytes().translate(self.is_word), bool)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        begins = offsets[(offsets > 0) & (offsets < len(data))]
        first[begins] = inside[begins]
        last[begins - 1] = inside[begins - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each word, in blocks, so that the scratch memory stays small."""
        data = np.frombuffer(data.tobytes().translate(self.folded), np.uint8)
        out, at = np.empty(len(starts), U64), 0
        while at < len(starts):
            low = int(starts[at])
            to = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES)))
            high = int(ends[to - 1])
            if high - low > len(self.up):
                self._grow(2 * (high - low))
            sums = np.zeros(high - low + 1, U64)
            np.cumsum(data[low:high] * self.up[:high - low], out=sums[1:])
            s, e = starts[at:to] - low, ends[at:to] - low
            out[at:to] = mix((sums[e] - sums[s]) * self.down[s] + (e - s).astype(U64))
            at = to
        return out


WHITESPACE = b" \t\n\v\f\r"
#: Words are what white space separates.
SPACED = WordRule(WHITESPACE, fold_case=False)
#: The same, A-Z read as a-z.
SPACED_FOLDED = WordRule(WHITESPACE, fold_case=True)
#: Words are runs of digits, letters and all that is not ASCII, A-Z read as a-z.
ALPHANUMERIC_FOLDED = WordRule(
    bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), fold_case=True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its texts; a null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets


def blocks_of_texts(column: pa.Array, most: int = 64 * BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of neighbouring texts of about ``most`` bytes, or one longer text:
    first row, end row, bytes and offsets within them."""
    data, offsets = text_bytes(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of_texts(rule: WordRule, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of joined texts and the n + 1 word offsets of the texts."""
    starts, ends = rule.edges(data, offsets)
    return rule.hashes(data, starts, ends), np.searchsorted(starts, offsets)


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring hashes, in order."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, U64)
    # Widths double: a run is the hash of two shorter runs that cover it.
    out, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        left, right = out[:len(out) - step], out[step:]
        out = mix(left * U64(0xD6E8FEB86659FD93) + (right ^ U64(have + 64 * step)))
        have += step
    return out
