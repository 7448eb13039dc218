"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts determine the longest range of complete turns that fits. Each subsequent window
starts with the active system turn and a few turns of history. These are context only: the loss mask covers an
assistant turn only in the window where it first appears.

To support conversations of any length, turns are numbered in parallel and formatted in *chapters*: chunks with a
bounded number of turns, each including the system turn and history it needs.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import text_or_empty
from tillwatch.llm.kernels.chat_template import ASSISTANT, SYSTEM, RenderedTurn, render
from tillwatch.llm.kernels.spans import SPANS_TYPE, Span
from tillwatch.llm.kernels.tokens import TOKEN_ID, Encoder, read_tokenizer
from tillwatch.llm.steps import map_batches
from tillwatch.skew.ordered_groups import SLICE, PrecedingAggregate, OrderedGroups

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "role", "text"]
_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_context_turns int, text string, "
    f"loss_spans {SPANS_TYPE}, token_ids array<int>, loss_mask array<boolean>"
)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits: ``tokens`` for the whole window, and ``history_turns`` and ``history_tokens`` for its history.

    Windows never cross chapter boundaries, so ``chapter_turns`` limits how much of a conversation a task holds
    in memory.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    chapter_turns: int = 4096

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.chapter_turns
        ):
            raise ValueError(
                "Need tokens >= 1, history_tokens >= 0 and 0 <= history_turns < chapter_turns."
            )


class _Turn(NamedTuple):
    role: str
    rendered: RenderedTurn
    ids: tuple[bytes, bytes, bytes]

    @property
    def n_tokens(self) -> int:
        return sum(map(len, self.ids)) // TOKEN_ID.itemsize


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str | None = None,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    A window's ``text`` contains ``n_context_turns`` context turns followed by its new turns, which start at the
    zero-based index ``first_turn``. ``loss_spans`` are the code point ranges of the new assistant texts, and
    ``loss_mask`` marks the corresponding ``token_ids``. Turns are never truncated: one that does not fit alongside
    the system turn gets its own window, flagged ``over_budget``.

    A null text or role is treated as empty. Unnumbered turns sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def format_chapters(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = Encoder(tokenizer_definition)
        for batch in batches:
            chapters = batch.to_pylist()
            for chapter, turns in zip(
                chapters,
                _encode_chapters([chapter["turns"] for chapter in chapters], encoder),
            ):
                n_overlap = len(turns) - chapter["n_own"]
                for context, start, end in _split_into_windows(
                    turns, n_overlap, budget
                ):
                    first_turn = (
                        chapter["chapter"] * budget.chapter_turns + start - n_overlap
                    )
                    yield chapter["conv_id"], first_turn, len(
                        context
                    ), *_assemble_window(context, turns[start:end])

    windows = map_batches(
        _split_into_chapters(conversations, budget), format_chapters, _WINDOW_SCHEMA
    )
    return windows.withColumn("over_budget", F.size("token_ids") > budget.tokens)


def _split_into_chapters(conversations: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect the ``turns`` of each ``chapter``: any preceding system turn and history, then ``n_own`` new turns."""
    turns = conversations.select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        F.zeroifnull("turn").alias("turn"),
        F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    last_system = PrecedingAggregate.max(
        F.when(F.col("role") == SYSTEM, F.struct(*_TURN_SORT_COLUMNS))
    )
    groups = OrderedGroups.of(turns, ["conv_id"], _TURN_SORT_COLUMNS).with_earlier(
        position=PrecedingAggregate.count(), system=last_system
    )

    position = F.col("position")
    start = F.col("chapter") * budget.chapter_turns
    first_chapter, last_chapter = (
        F.expr(f"(position + {offset}) div {budget.chapter_turns}")
        for offset in (0, budget.history_turns)
    )
    system = F.struct((position - 1).alias("position"), "system.role", "system.text")
    include_system = (position == start - budget.history_turns) & F.col(
        "system"
    ).isNotNull()
    entry = F.explode(
        F.array_compact(
            F.array(
                F.when(include_system, system), F.struct("position", "role", "text")
            )
        )
    )
    exploded_df = groups.rows.withColumn(
        "chapter", F.explode(F.sequence(first_chapter, last_chapter))
    ).withColumn("entry", entry)
    # If no conversation was sliced, rows are already co-located, so grouping by the slice column avoids a shuffle.
    chapters = exploded_df.groupBy(
        "conv_id", "chapter", *([] if groups.slices else [SLICE])
    ).agg(
        F.sort_array(F.collect_list("entry")).alias("turns"),
        F.count_if(F.col("entry.position") >= start).alias("n_own"),
    )
    return chapters.where(F.col("n_own") > 0).drop(SLICE)


def _encode_chapters(
    chapters: list[list[dict]], encoder: Encoder
) -> Iterator[list[_Turn]]:
    """Render and tokenize turns, encoding markers and text separately so no token crosses a loss mask boundary."""
    rendered = [
        [render(turn["role"], turn["text"]) for turn in chapter] for chapter in chapters
    ]
    parts = [part.encode() for chapter in rendered for turn in chapter for part in turn]
    ids = batched(encoder.encode(parts), len(RenderedTurn._fields))
    for chapter, texts in zip(chapters, rendered):
        yield [
            _Turn(turn["role"], text, next(ids)) for turn, text in zip(chapter, texts)
        ]


def _split_into_windows(
    turns: Sequence[_Turn], start: int, budget: WindowBudget
) -> Iterator[tuple[list[_Turn], int, int]]:
    """Yield each window's context turns and half-open range of new turns, beginning at index ``start``."""
    prefix_sums = [0, *accumulate(turn.n_tokens for turn in turns)]
    system_indices = [i for i, turn in enumerate(turns) if turn.role == SYSTEM]
    while start < len(turns):
        n_system_seen = bisect_right(system_indices, start)
        system_index = system_indices[n_system_seen - 1] if n_system_seen else -1
        context = [turns[system_index]] if 0 <= system_index < start else []
        available_tokens = budget.tokens - sum(turn.n_tokens for turn in context)
        history_budget = max(
            0, min(budget.history_tokens, available_tokens - turns[start].n_tokens)
        )
        min_history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget
        )
        history_start = min(
            start,
            max(min_history_start, start - budget.history_turns, system_index + 1),
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*context, *turns[history_start:start]], start, end
        start = end


def _assemble_window(
    context: list[_Turn], new_turns: Sequence[_Turn]
) -> tuple[str, list[Span], np.ndarray, np.ndarray]:
    """Build a window's text, loss spans, token ids and loss mask."""
    turns = [*context, *new_turns]
    texts = [part for turn in turns for part in turn.rendered]
    ids = [part for turn in turns for part in turn.ids]
    is_target = [
        i >= len(context) and turn.role == ASSISTANT for i, turn in enumerate(turns)
    ]
    has_loss = [flag for target in is_target for flag in (False, target, False)]
    offsets = [0, *accumulate(map(len, texts))]
    spans = [(offsets[i], offsets[i + 1]) for i, flag in enumerate(has_loss) if flag]
    mask = np.repeat(has_loss, [len(part) // TOKEN_ID.itemsize for part in ids])
    return (
        "".join(texts),
        spans,
        np.frombuffer(b"".join(ids), TOKEN_ID).astype(np.int32),
        mask,
    )
