"""Tokenize documents and build the graph for a skip-chain conditional random field (CRF).

A token is a run of letters and digits, joined across single symbols such as ``.`` or ``@``. Plain
lower-case words only provide context and are not nodes, unless they are assigned values, as in
``password=word``. Chain edges link adjacent tokens. Skip edges link a token to its first mention
in the document, matched either exactly or ignoring case and joiner characters.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wellpanel.llm import arrays
from wellpanel.llm.pii_patterns import PATTERN_KINDS
from wellpanel.llm.skip_chain import NO_FEATURE, Graph
from wellpanel.llm.texts import PREFIX_BYTE_MASKS, TextBlock, byte_set, hash_words

# Label 0 means "not PII".
LABELS = (None, *PATTERN_KINDS, "secret", "person")

_ADDRESS, _WORD, _NUMBER, _MIXTURE, _ASSIGNED_WORD = range(5)
_LABELS_BY_TOKEN_TYPE = [
    (None, "email"),
    (None, "person"),
    (None, "ip", "card", "phone"),
    (None, "secret"),
    (None, "secret", "person"),
]
_JOINERS = b"._%+@-"
_JOINER = byte_set(_JOINERS)
_DIGIT_OR_AT = byte_set(b"0123456789@")
_CAPITAL = byte_set(string.ascii_uppercase.encode())
_DIGIT = byte_set(string.digits.encode())
_HEX = byte_set(string.hexdigits.encode())
_LENGTH_BUCKET_BOUNDS = [2, 4, 8, 12, 16, 20, 32, 65]
# Separators allowed between two tokens of the same name or number.
_INNER_GAPS = [int.from_bytes(gap, "little") for gap in (b" ", b" (", b") ", b")")]
# Byte sequences that immediately precede the value in an assignment.
_ASSIGNMENTS = (b"=", b"= ", b'="', b"='", b'= "', b"= '", b':"', b': "', b": '")
_GAP_BYTES = 4


class Tokens:
    """A block's CRF nodes: byte ``starts`` and ``ends``, document index ``text``, and ``graph``.

    ``continues`` flags nodes that are close enough to the previous node to be part of its span.
    """

    def __init__(self, block: TextBlock):
        starts, ends = _token_ranges(block)
        doc_idx = arrays.owners(block.by_text(starts))
        is_assigned = _follows_assignment(block, starts, doc_idx)
        nodes = np.flatnonzero(_is_entity_candidate(block, starts, ends) | is_assigned)
        self.starts = starts[nodes]
        self.ends = ends[nodes]
        self.text = doc_idx[nodes]
        node_tokens = TextBlock(_extract_substrings(block, self.starts, self.ends))

        def get_neighbour_ranges(offset: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the byte ranges of the tokens at ``offset``, empty at document boundaries."""
            idx = (nodes + offset).clip(0, len(starts) - 1)
            exists = (idx == nodes + offset) & (doc_idx[idx] == self.text)
            boundary = block.bounds[self.text + (offset > 0)]
            return np.where(exists, starts[idx], boundary), np.where(
                exists, ends[idx], boundary
            )

        lowercased = block.data.lower()
        windows = arrays.uint64_windows(block.data)
        prev_start, prev_end = get_neighbour_ranges(-1)
        prev_hash = hash_words(lowercased, prev_start, prev_end)
        gap_lengths = np.minimum(self.starts - prev_end, _GAP_BYTES)
        gap_before = windows[self.starts - gap_lengths] & PREFIX_BYTE_MASKS[gap_lengths]
        gap_after = (
            windows[self.ends]
            & PREFIX_BYTE_MASKS[np.minimum(get_neighbour_ranges(1)[0] - self.ends, 1)]
        )

        follows_node = (np.diff(nodes, prepend=-2) == 1) & ~arrays.changes(self.text)
        self.continues = follows_node & np.isin(gap_before, _INNER_GAPS)
        token_type, *shapes = _shape_features(node_tokens, self.continues)
        is_word = token_type == _WORD
        token_type[is_word & is_assigned[nodes]] = _ASSIGNED_WORD
        first_mention, is_exact_match = self._first_mentions(node_tokens)
        seen_before = first_mention < np.arange(len(nodes))
        skip_targets = [
            np.flatnonzero(seen_before & mask)
            for mask in (is_exact_match, ~is_exact_match)
        ]
        # Omit chain edges between mentions of the same token, which skip edges already connect, and
        # between words in different phrases, which carry no information about each other.
        follows_node &= arrays.changes(first_mention) & (
            self.continues | ~(is_word | np.roll(is_word, 1))
        )
        chain_targets = [
            np.flatnonzero(follows_node & mask)
            for mask in (self.continues, ~self.continues)
        ]

        prev2_hash = hash_words(lowercased, *get_neighbour_ranges(-2))
        context_features = [
            _combine_features(prev_hash, gap_before),
            _combine_features(prev2_hash, prev_hash),
            _combine_features(prev2_hash, self.continues),
        ]
        surface_features = [*shapes, gap_before, gap_after]
        templates = [seen_before, prev_hash, *context_features, *surface_features]
        features = np.array(
            [
                _combine_features(token_type, np.uint64(i), values)
                for i, values in enumerate(templates)
            ]
        )
        # Only the preceding context can identify a word as a name or a secret.
        features[-len(surface_features) :, is_word] = NO_FEATURE
        # An honorific only counts together with its separator; a config key counts with any.
        features[1, token_type == _WORD] = NO_FEATURE
        # Apply the prior against a name only once, regardless of the number of mentions.
        features[0, (token_type == _WORD) & seen_before] = NO_FEATURE
        allowed = np.array(
            [[label in labels for labels in _LABELS_BY_TOKEN_TYPE] for label in LABELS]
        )[:, token_type]
        edges = [(dst - 1, dst) for dst in chain_targets], [
            (first_mention[dst], dst) for dst in skip_targets
        ]
        self.graph = Graph(
            features, allowed, *edges, cued=np.flatnonzero(token_type == _WORD)
        )

    def _first_mentions(self, tokens: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's first normalized match in its document, and whether it is exact."""
        lowercased = tokens.lower()
        bounds = arrays.lengths_to_offsets(~lowercased.is_in(_JOINER))[
            lowercased.bounds
        ]
        normalized_hash = hash_words(
            lowercased.data.translate(None, _JOINERS), bounds[:-1], bounds[1:]
        )
        order = np.argsort(normalized_hash, kind="stable")
        is_group_start = arrays.changes(normalized_hash[order]) | arrays.changes(
            self.text[order]
        )
        first_mention = np.empty_like(order)
        first_mention[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
        exact_hash = hash_words(tokens.data, tokens.bounds[:-1], tokens.bounds[1:])
        return first_mention, exact_hash[first_mention] == exact_hash


def _token_ranges(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    in_word = block.is_in_word()
    is_joiner = np.zeros(len(in_word) + 1, bool)
    is_joiner[1:-2] = block.is_in(_JOINER)[1:-1] & in_word[:-2] & in_word[2:]
    is_joiner[block.bounds] = is_joiner[block.bounds - 1] = False
    return block.runs(in_word | is_joiner[:-1])


def _is_entity_candidate(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens that are capitalized or contain a digit or ``@``."""
    first_bytes = np.frombuffer(block.data, np.uint8)[starts]
    is_candidate = np.frombuffer(_CAPITAL, bool)[first_bytes]
    marker_offsets = np.flatnonzero(block.is_in(_DIGIT_OR_AT))
    token_idx = np.searchsorted(ends, marker_offsets, "right")
    is_candidate[
        token_idx[token_idx < np.searchsorted(starts, marker_offsets, "right")]
    ] = True
    non_ascii = np.flatnonzero(first_bytes > 0x7F)
    initials = pc.utf8_slice_codeunits(
        _extract_substrings(block, starts[non_ascii], ends[non_ascii]), 0, 1
    )
    is_candidate[non_ascii] |= pc.utf8_is_upper(initials).to_numpy(zero_copy_only=False)
    return is_candidate


def _follows_assignment(
    block: TextBlock, starts: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens that directly follow an assignment operator in the same document."""
    preceding_bytes = arrays.uint64_windows(bytes(8) + block.data)[starts]
    offset_in_doc = starts - block.bounds[doc_idx]
    is_assigned = np.zeros(len(starts), bool)
    for operator in _ASSIGNMENTS:
        matches = preceding_bytes >> 8 * (8 - len(operator)) == int.from_bytes(
            operator, "little"
        )
        is_assigned |= matches & (offset_in_doc >= len(operator))
    return is_assigned


def _extract_substrings(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    data = np.frombuffer(block.data, np.uint8)[
        arrays.concat_ranges(starts, ends - starts)
    ]
    return arrays.to_binary_array(arrays.lengths_to_offsets(ends - starts), data).view(
        pa.string()
    )


def _shape_features(
    tokens: TextBlock, continues_span: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each token's type, punctuation feature and shape feature (punctuation and length).

    A short number's shape also records whether it is next to another, as in a card's digit groups.
    """

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return arrays.segment_sums(tokens.is_in(byte_class), tokens.bounds)

    lengths = np.diff(tokens.bounds)
    n_digits = count_bytes(_DIGIT)
    has_letters = n_digits + count_bytes(_JOINER) < lengths
    conditions = [count_bytes(byte_set(b"@")) > 0, n_digits == 0, ~has_letters]
    token_type = np.select(conditions, [_ADDRESS, _WORD, _NUMBER], _MIXTURE)
    punctuation = _combine_features(
        count_bytes(byte_set(b".")).clip(max=np.where(token_type == _ADDRESS, 1, 4)),
        np.where(token_type == _NUMBER, count_bytes(byte_set(b"-")).clip(max=4), 0),
    )
    after_number = (
        continues_span & (token_type == _NUMBER) & np.roll(token_type == _NUMBER, 1)
    )
    shape = _combine_features(
        punctuation,
        (after_number | np.roll(after_number, -1)) & (lengths <= 4),
        np.where(token_type == _NUMBER, n_digits.clip(max=20), 0),
        np.where(
            token_type == _MIXTURE, np.digitize(lengths, _LENGTH_BUCKET_BOUNDS), 0
        ),
        (token_type == _MIXTURE) & (count_bytes(_HEX) == lengths),
    )
    return token_type, punctuation, shape


def _combine_features(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    combined = first.astype(np.uint64)
    for values in others:
        combined = arrays.mix64(combined + arrays.GOLDEN_RATIO_64) ^ values.astype(
            np.uint64
        )
    return combined
