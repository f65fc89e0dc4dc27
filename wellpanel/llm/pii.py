"""Detect and mask PII using validated patterns and a skip-chain conditional random field (CRF).

The patterns match well-formed values. The CRF adds names, credentials, and numbers that fail
pattern validation. Its skip edges link mentions of the same token, so a name introduced once as
"Dr. Lane" is also detected without that context, anywhere in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from wellpanel.llm import arrays, frames
from wellpanel.llm.pii_examples import generate_synthetic_examples
from wellpanel.llm.pii_patterns import Span, pattern_spans
from wellpanel.llm.pii_tokens import LABELS, Tokens
from wellpanel.llm.skip_chain import SkipChainCrf
from wellpanel.llm.texts import TextBlock, byte_set

KINDS = LABELS[1:]

_CONTINUATION = byte_set(range(0x80, 0xC0))
_SPANS_DDL = "array<struct<kind string, start long, end long>>"
_SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_tagger(examples: Iterable[tuple[str, Sequence[Span]]]) -> SkipChainCrf:
    """Train a tagger on texts and their labelled spans. The examples must fit in memory."""
    texts, spans = zip(*examples)
    block = TextBlock(pa.array(texts, pa.string()))
    tokens = Tokens(block)
    starts, ends = (
        _code_point_offsets(block, byte_offsets)
        for byte_offsets in (tokens.starts, tokens.ends)
    )
    labels = np.zeros(len(starts), np.int64)
    for offset, text_spans in zip(_code_point_offsets(block, block.bounds), spans):
        for kind, start, end in text_spans:
            first_token = np.searchsorted(ends, offset + start, "right")
            labels[first_token : np.searchsorted(starts, offset + end)] = LABELS.index(
                kind
            )
    return SkipChainCrf.fit(tokens.graph, labels, len(LABELS))


def fit_tagger_to_corpus(
    docs: DataFrame,
    text_col: str = "text",
    n_examples: int = 400,
    max_example_bytes: int = 4096,
) -> SkipChainCrf:
    """Train a tagger without annotations by injecting synthetic entities into corpus texts.

    Up to ``n_examples`` texts of at most ``max_example_bytes`` each are sampled by hash.
    """
    texts = docs.select(
        lit(0).alias("label"), frames.sanitise_text(text_col).alias("text")
    )
    short_texts = texts.filter(octet_length("text").between(1, max_example_bytes))
    sample, _ = frames.stratified_sample(short_texts, "text", n_examples)
    base_texts = sample.toArrow().sort_by("lot")["text"].to_pylist()
    return fit_tagger(generate_synthetic_examples(base_texts, n_examples))


def find_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, text_col: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (pattern matches) and ``spans`` (those plus the tagger's additions).

    Both list ``(kind, start, end)`` in code points, sorted in :data:`KINDS` order and then by start.
    Spans may overlap, except for pattern matches of the same kind. Null or empty texts have none.
    """
    shared_tagger = frames.share(docs.sparkSession, tagger)

    def find_in_block(block: TextBlock) -> dict[str, pa.Array]:
        pattern_matches, spans = find_spans(block, shared_tagger.value)
        return {
            "pattern_spans": pa.array(pattern_matches, _SPANS),
            "spans": pa.array(spans, _SPANS),
        }

    find_udf = frames.make_block_udf(
        find_in_block, f"pattern_spans {_SPANS_DDL}, spans {_SPANS_DDL}"
    )
    return frames.with_struct_fields(docs, find_udf(frames.sanitise_text(text_col)))


def mask_personal_data(
    docs: DataFrame, tagger: SkipChainCrf, text_col: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    Null texts and texts without PII are left unchanged.
    """
    shared_tagger = frames.share(docs.sparkSession, tagger)

    def mask_block(block: TextBlock) -> dict[str, pa.Array]:
        _, spans_by_text = find_spans(block, shared_tagger.value)
        texts_with_spans = zip(block.texts, spans_by_text)
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return {"masked": pa.array(masked, pa.string())}

    masked = frames.make_block_udf(mask_block, "masked string")(
        frames.sanitise_text(text_col)
    )
    return docs.withColumn(text_col, coalesce(masked["masked"], col(text_col)))


def find_spans(
    block: TextBlock, tagger: SkipChainCrf
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the pattern spans and the combined pattern and tagger spans for each text."""
    may_match = pc.match_substring_regex(block.texts, "[0-9@]").tolist()
    pattern_matches = [
        pattern_spans(t.as_py()) if is_candidate else []
        for t, is_candidate in zip(block.texts, may_match)
    ]
    spans = list(pattern_matches)
    for text_idx, predicted_spans in _tagged_spans(block, tagger).items():
        covered = np.zeros(predicted_spans[-1].end, bool)
        for _, start, end in pattern_matches[text_idx]:
            covered[start:end] = True
        new_spans = [
            span for span in predicted_spans if not covered[span.start : span.end].all()
        ]
        spans[text_idx] = sorted(
            spans[text_idx] + new_spans, key=lambda s: (KINDS.index(s.kind), *s[1:])
        )
    return pattern_matches, spans


def _tagged_spans(block: TextBlock, tagger: SkipChainCrf) -> dict[int, list[Span]]:
    """Group consecutive tokens with the same predicted label into spans, keyed by text index."""
    tokens = Tokens(block)
    labels = tagger.marginals(tokens.graph).argmax(axis=0)
    is_run_start = arrays.changes(labels) | ~tokens.continues
    first_tokens = np.flatnonzero(is_run_start & (labels > 0))
    last_tokens = np.flatnonzero(np.roll(is_run_start, -1) & (labels > 0))
    text_indices = tokens.text[first_tokens]
    starts = tokens.starts[first_tokens]
    # Include a phone number's leading "+" or "(", which is not part of any token.
    has_prefix = np.isin(np.frombuffer(block.data, np.uint8)[starts - 1], list(b"+("))
    starts -= (
        has_prefix
        & (labels[first_tokens] == LABELS.index("phone"))
        & (starts > block.bounds[text_indices])
    )
    char_offsets = _code_point_offsets(
        block, np.array([starts, tokens.ends[last_tokens], block.bounds[text_indices]])
    )
    spans = defaultdict(list)
    for text_idx, label, (start, end, offset) in zip(
        text_indices.tolist(), labels[first_tokens], char_offsets.T.tolist()
    ):
        spans[text_idx].append(Span(LABELS[label], start - offset, end - offset))
    return spans


def _code_point_offsets(block: TextBlock, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in the block to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(block.is_in(_CONTINUATION)), byte_offsets
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
