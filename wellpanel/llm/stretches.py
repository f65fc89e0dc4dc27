"""Pre-tokenization: split texts at tokenizer boundaries so each distinct segment is encoded once."""

from __future__ import annotations

import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa

from wellpanel.llm import arrays
from wellpanel.llm.texts import TextBlock, byte_set

_BLANK = byte_set(b" \n")
_VISIBLE = byte_set(range(0x21, 0x7F))
_LETTER = byte_set(string.ascii_letters.encode())
_PUNCTUATION = byte_set(b".,")
# UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_START = byte_set(range(0xC3, 0xE0))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class PreTokenizedBlock:
    """A block's texts, dictionary-encoded as sequences of ``distinct`` segments (mostly words).

    A segment ends before a space or line feed that follows a visible character, and before a full
    stop or comma that follows an ASCII letter. This suits tokenizers that split on whitespace and
    between letters and punctuation, and that do not add a prefix space.
    """

    def __init__(self, block: TextBlock):
        after_visible = np.zeros(len(block.data) + 2, bool)
        after_visible[1:-1] = block.is_in(_VISIBLE)
        after_visible[2:] |= block.is_in(_TWO_BYTE_START)
        is_boundary = np.append(block.is_in(_BLANK) & after_visible[:-2], True)
        is_boundary[1:-1] |= block.is_in(_PUNCTUATION)[1:] & block.is_in(_LETTER)[:-1]
        is_boundary[block.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = arrays.to_binary_array(
            offsets, np.frombuffer(block.data, np.uint8)
        ).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.sequence: np.ndarray = encoded.indices.to_numpy()
        self._by_text = block.by_text(offsets)

    def spell_out(
        self, offsets: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the distinct segments' offsets and token ids into per-text offsets and token ids."""
        lengths = np.diff(offsets)[self.sequence]
        text_token_ids = token_ids[
            arrays.concat_ranges(offsets[self.sequence], lengths)
        ]
        return arrays.lengths_to_offsets(lengths)[self._by_text], text_token_ids
