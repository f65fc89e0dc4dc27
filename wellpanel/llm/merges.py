"""Byte-level BPE vocabulary with pre-tokenization, exact merging and decoding."""

from __future__ import annotations

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from wellpanel.llm import arrays

# Latin letters after an optional space are always a single word, so they skip the pre-tokenizer.
_ONE_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ſ]+\z"
# A merge packs its rank in the high bits and its token id in the low bits; the smallest goes first.
_ID_BITS = 32
_ID_MASK = 2**_ID_BITS - 1
_NO_MERGE = np.iinfo(np.int64).max
_SHORT_WORD_BYTES = 48


class ByteVocabulary:
    """A byte-level BPE loaded from ``tokenizer.json``; configs with extra steps are rejected.

    Added tokens are matched wherever their strings occur in a text.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(b"(%s)" % b"|".join([*longest_first, b"(?!)"]))
        self._splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )

        merges = self._merge_by_pair = {}
        for rank, pair in enumerate(config["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges[vocab[left] << _ID_BITS | vocab[right]] = (
                rank << _ID_BITS | vocab[left + right]
            )
        self._pairs, self._merges = np.array(sorted(merges.items())).T.copy()

    def split(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split text chunks into words, returning the per-chunk word offsets and the words."""
        offsets, data = arrays.from_binary_array(chunks, np.uint8)
        is_single_word = pc.match_substring_regex(chunks.view(pa.string()), _ONE_WORD)
        indices_to_split = np.flatnonzero(pc.invert(is_single_word))
        inner_offsets = []
        for pos, chunk in zip(
            offsets[indices_to_split].tolist(), chunks.take(indices_to_split).tolist()
        ):
            for length in self._word_lengths(chunk)[:-1]:
                inner_offsets.append(pos := pos + length)
        word_offsets = np.sort(np.append(offsets, np.array(inner_offsets, np.int64)))
        return np.searchsorted(word_offsets, offsets), arrays.to_binary_array(
            word_offsets, data
        )

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word offsets and token ids, merging the lowest-ranked, then leftmost, pair first."""
        offsets, data = arrays.from_binary_array(words, np.uint8)
        lengths = np.diff(offsets)
        is_added = pc.is_in(words, pa.array(list(self._added), pa.binary()))
        needs_fallback = (lengths > _SHORT_WORD_BYTES) | is_added.to_numpy(
            zero_copy_only=False
        )
        # Each token is stored in the slot of its first byte.
        slots = np.full(len(data), -1)
        positions = arrays.concat_ranges(
            offsets[:-1][~needs_fallback], lengths[~needs_fallback]
        )
        self._merge_together(
            slots, positions, self._byte_ids[data[positions]], lengths[~needs_fallback]
        )
        for word_idx in np.flatnonzero(needs_fallback):
            ids = self._merge_one(words[word_idx].as_py())
            slots[offsets[word_idx] : offsets[word_idx] + len(ids)] = ids
        filled = np.flatnonzero(slots >= 0)
        return np.searchsorted(filled, offsets), slots[filled]

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each id sequence to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        token_offsets, data = arrays.from_binary_array(
            self._spellings.take(pa.array(ids, mask=is_unknown)), "u1"
        )
        texts = arrays.to_binary_array(token_offsets[offsets], data).tolist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _merge_together(
        self,
        slots: np.ndarray,
        positions: np.ndarray,
        ids: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Apply one merge per word in each vectorised step, writing finished words to ``slots``."""
        merges = self._merge_of(ids, np.roll(ids, -1))
        while len(lengths):
            offsets = arrays.lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(merges, offsets[:-1])
            has_merge = best_merges != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            slots[positions[~is_active]] = ids[~is_active]

            candidates = np.flatnonzero(merges == np.repeat(best_merges, lengths))
            left_idx = candidates[np.searchsorted(candidates, offsets[:-1][has_merge])]
            ids[left_idx], is_active[left_idx + 1] = (
                best_merges[has_merge] & _ID_MASK,
                False,
            )
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            positions = positions[active_idx]
            merges = merges[active_idx]
            lengths = lengths[has_merge] - 1
            merged_idx = np.searchsorted(active_idx, left_idx)
            stale_idx = np.append(merged_idx - 1, merged_idx)
            merges[stale_idx] = self._merge_of(
                ids[stale_idx], ids.take(stale_idx + 1, mode="wrap")
            )

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices, found = arrays.search_sorted(self._pairs, left << _ID_BITS | right)
        return np.where(found, self._merges.take(indices, mode="clip"), _NO_MERGE)

    def _merge_one(self, word: bytes) -> list[int]:
        """Apply the merges to one word using a heap, in near-linear time even for very long words."""
        if word in self._added:
            return [self._added[word]]
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        next_pos = [*range(1, len(ids) + 1)]
        prev_pos = [*range(-1, len(ids))]

        def get_merge(pos: int) -> int | None:
            if pos < 0 or ids[pos] < 0:
                return None
            return self._merge_by_pair.get(ids[pos] << _ID_BITS | ids[next_pos[pos]])

        heap = sorted(
            (merge, pos)
            for pos in range(len(word))
            if (merge := get_merge(pos)) is not None
        )
        while heap:
            merge, pos = heapq.heappop(heap)
            if get_merge(pos) != merge:
                continue
            ids[pos], ids[next_pos[pos]] = merge & _ID_MASK, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (merge := get_merge(changed_pos)) is not None:
                    heapq.heappush(heap, (merge, changed_pos))
        return [token_id for token_id in ids if token_id >= 0]

    def _word_lengths(self, chunk: bytes) -> list[int]:
        lengths = []
        for part in self._added_pattern.split(chunk):
            if part in self._added:
                lengths.append(len(part))
            else:
                lengths += [
                    len(word)
                    for word, _ in self._splitter.pre_tokenize_str(part.decode())
                ]
        return lengths


def _unicode_to_bytes() -> dict[str, int]:
    """Map vocabulary characters to bytes: printable bytes appear as is, the rest from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(non_printable, 256)
    }


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only a plain byte-level BPE without a normaliser is supported"
        )
