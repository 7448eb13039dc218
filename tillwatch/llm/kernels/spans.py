"""Utilities for half-open text spans."""

from collections.abc import Iterable

SPANS_TYPE = "array<struct<start: long, end: long>>"

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def without(text: bytes, spans: list[Span]) -> bytes:
    """Return ``text`` with ``spans`` removed. The spans must be sorted and disjoint."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
