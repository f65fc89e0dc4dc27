"""Blocks of whole texts stored in a contiguous UTF-8 buffer for vectorised processing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wellpanel.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    from_binary_array,
    mix64,
)

BLOCK_BYTES = 2**20
BLOCK_TEXTS = 2**14

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


def byte_set(members: Iterable[int]) -> bytes:
    """Build a byte membership lookup table for :meth:`TextBlock.is_in`."""
    member_set = set(members)
    return bytes(value in member_set for value in range(256))


_WORD_BYTES = byte_set(
    value for value in range(256) if value > 0x7F or chr(value).isalnum()
)


class TextBlock:
    """Concatenated texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        self.texts = texts.fill_null("") if texts.null_count else texts
        self.bounds, content = from_binary_array(self.texts, np.uint8)
        self.data = content.tobytes()

    def __len__(self) -> int:
        return len(self.texts)

    def lower(self) -> TextBlock:
        """Return a new block with the texts lowercased."""
        return TextBlock(pc.utf8_lower(self.texts))

    def is_in(self, lookup_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in a :func:`byte_set`."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def is_in_word(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a letter or digit.

        All non-ASCII characters count, except the punctuation and symbols in U+0080 to U+00BF and
        U+2000 to U+2FFF.
        """
        data = np.frombuffer(self.data, np.uint8)
        mask = np.append(self.is_in(_WORD_BYTES), [False, False])
        for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
            mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes)] = (
                False
            )
        return mask[:-2]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of True in ``mask``, split at text boundaries."""
        is_first, is_last = mask.copy(), mask.copy()
        is_first[1:] &= ~mask[:-1]
        is_last[:-1] &= ~mask[1:]
        boundaries = self.bounds[(self.bounds > 0) & (self.bounds < len(mask))]
        is_first[boundaries], is_last[boundaries - 1] = (
            mask[boundaries],
            mask[boundaries - 1],
        )
        return np.flatnonzero(is_first), np.flatnonzero(is_last) + 1

    def by_text(self, positions: np.ndarray) -> np.ndarray:
        """Return the offsets that group sorted byte positions by text."""
        return np.searchsorted(positions, self.bounds)


def iter_text_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield consecutive blocks of at most ``max_bytes``. A longer text gets its own block."""
    offsets, _ = from_binary_array(texts, np.uint8)
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + BLOCK_TEXTS)
        yield TextBlock(texts[start:stop])
        start = stop


def hash_words(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, computed over all of its bytes."""
    lengths = ends - starts
    windows = uint64_windows(data)
    seeds = (lengths + 1).astype(np.uint64) * GOLDEN_RATIO_64
    hashes = mix64(
        seeds ^ (windows[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        idx = np.flatnonzero(lengths > offset)
        next_bytes = (
            windows[starts[idx] + offset]
            & PREFIX_BYTE_MASKS[np.minimum(lengths[idx] - offset, 8)]
        )
        hashes[idx] = mix64(hashes[idx] ^ next_bytes)
    for idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
        hashes[idx] = xxhash.xxh3_64_intdigest(data[starts[idx] : ends[idx]])
    return hashes
