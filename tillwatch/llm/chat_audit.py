"""Audit formatted conversations to verify that no turn was dropped and no response is trained on twice."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame

from tillwatch.llm.kernels.chat_template import parse, unescape
from tillwatch.llm.steps import map_rows

_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute one row of digests per conversation from the output of ``chat_windows.format_conversations``.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of the ``n_turns`` new turns.
    ``loss_sha256`` hashes the unescaped text in the loss spans, which is ``loss_chars`` code points long.
    ``formatted_chars`` is the total length of all ``n_windows`` windows, including context. Windows must be hashed
    in order, but only one is held in memory at a time.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = n_windows = 0
            for _, n_context_turns, formatted, loss_spans in conversation:
                new_turns = list(islice(parse(formatted), n_context_turns, None))
                loss_text = "".join(
                    unescape(formatted[span["start"] : span["end"]])
                    for span in loss_spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(new_turns)
                loss_chars += len(loss_text)
                formatted_chars += len(formatted)
                n_windows += 1
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows

    sorted_df = windows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(
        sorted_df.select("conv_id", "n_context_turns", "text", "loss_spans"),
        compute_digests,
        _DIGEST_SCHEMA,
    )
