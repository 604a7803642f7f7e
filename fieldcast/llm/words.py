"""Words of a text as 64-bit hashes, found in its UTF-8 bytes with NumPy.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
as a-z. Every byte of a non-ASCII character is 0x80 or more, so words can be
found byte by byte.
"""

from __future__ import annotations

import re

import numpy as np

SEPARATOR = re.compile(rb"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]")
BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def _byte_codes() -> np.ndarray:
    """One more than each byte's lower-case value for bytes of words, 0 for separators."""
    codes = np.arange(1, 257, dtype=np.uint64)
    codes[65:91] += 32
    for byte in range(128):
        if SEPARATOR.match(bytes([byte])):
            codes[byte] = 0
    return codes


CODES = _byte_codes()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _block_hashes(block: bytes) -> np.ndarray:
    codes = CODES[np.frombuffer(block, np.uint8)]
    inside = codes != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not starts.size:
        return np.empty(0, np.uint64)
    at = np.flatnonzero(inside)
    offset = at - starts[np.searchsorted(starts, at, side="right") - 1]
    powers = np.multiply.accumulate(np.full(int(offset.max()) + 1, BASE))
    return mix(np.add.reduceat(codes[at] * powers[offset], np.flatnonzero(offset == 0)))


def word_hashes(text: bytes | None) -> np.ndarray:
    """Hashes of the words of a UTF-8 text in order; empty for a null text.

    Long texts are hashed in blocks that end between words, so the working
    memory does not grow with the text.
    """
    parts, start = [], 0
    text = text or b""
    while start < len(text):
        cut = SEPARATOR.search(text, min(start + BLOCK_BYTES, len(text)))
        end = cut.start() if cut else len(text)
        parts.append(_block_hashes(text[start:end]))
        start = end + 1
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def joined_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words."""
    total = np.zeros(max(0, words.size - n + 1), np.uint64)
    for i in range(n):
        total = total * BASE + words[i: i + total.size]
    return mix(total)
