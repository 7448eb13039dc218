"""Pack tokenized documents into fixed-length training sequences with little padding.

Each partition runs streaming best-fit bin packing in bounded memory. A fixed number of sequences stay open, and
each piece goes to the one with the tightest fit. If it fits in none, the fullest sequence is emitted to free a slot.
Only the sequences still open at the end are shuffled, to be merged with those from adjacent partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import text_bytes
from tillwatch.llm.kernels.tokens import TOKEN_ID, Encoder, read_tokenizer
from tillwatch.llm.steps import map_batches, map_rows, step

_PACKED_PIECE_SCHEMA = "sequence_id long, offset long, doc_id long, start long, length long, doc_tokens long, ids binary"
_PARTITIONS_PER_MERGE = 4
# A sequence ID encodes the merge-pass flag, the partition ID and a per-task counter.
_COUNT_BITS = 32
_MERGE_PASS_BIT = 1 << 62


class Piece(NamedTuple):
    """A slice of ``length`` token IDs, beginning at ``start``, from a document with ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class BestFitPacker:
    """Best-fit bin packer for sequences of ``capacity`` tokens, with at most ``limit`` sequences open at a time."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._by_room: list[tuple[int, list[Piece]]] = []

    def pack(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack ``pieces`` in input order, yielding sequences as they fill up or are evicted."""
        for piece in pieces:
            index = bisect_left(self._by_room, piece.length, key=itemgetter(0))
            remaining, sequence = (
                self._by_room.pop(index)
                if index < len(self._by_room)
                else (self._capacity, [])
            )
            sequence.append(piece)
            if remaining == piece.length:
                yield sequence
                continue
            if len(self._by_room) == self._limit:
                yield self._by_room.pop(0)[1]
            insort(
                self._by_room, (remaining - piece.length, sequence), key=itemgetter(0)
            )

    def leftovers(self) -> list[list[Piece]]:
        """Return the sequences that are still open."""
        return [sequence for _, sequence in self._by_room]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    open_sequences: int = 512,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack it into sequences of at most ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``. Returns one row per piece with its ``sequence_id``,
    ``offset`` within the sequence (pieces are contiguous), ``doc_id``, ``start`` within the document, ``length``,
    the document's ``doc_tokens``, and ``ids`` as little-endian 32-bit integers. The result is materialized, so
    sequence IDs are stable across reads and executor failures. Which pieces share a sequence depends on the input
    partitioning.

    Null or empty text produces the single token ``eos_id``. Every row is packed, even if its ID is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or open_sequences < 1:
        raise ValueError("capacity and open_sequences must be at least 1.")
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packer = BestFitPacker(capacity, open_sequences)
        pieces = _tokenize_into_pieces(
            batches, Encoder(tokenizer_definition), capacity, eos_id
        )
        yield from _packed_piece_rows(packer.pack(pieces), _sequence_ids())
        merge_group = TaskContext.get().partitionId() // _PARTITIONS_PER_MERGE
        for sequence in packer.leftovers():
            yield from ((-1 - merge_group, None, *piece) for piece in sequence)

    def merge_leftovers(rows: Iterator[tuple]) -> Iterator[tuple]:
        sequence_ids = _sequence_ids(_MERGE_PASS_BIT)
        for _, group in groupby(rows, itemgetter(0)):
            packer = BestFitPacker(capacity, open_sequences * _PARTITIONS_PER_MERGE)
            yield from _packed_piece_rows(
                packer.pack(Piece(*row[2:]) for row in group), sequence_ids
            )
            yield from _packed_piece_rows(packer.leftovers(), sequence_ids)

    # Until the merge pass, leftover pieces have a negative sequence ID that encodes their merge group.
    packed = step(
        map_batches(
            documents.select("doc_id", text_bytes().alias("text")),
            pack_partition,
            _PACKED_PIECE_SCHEMA,
        )
    )
    is_leftover = F.col("sequence_id") < 0
    leftovers = packed.where(is_leftover).repartition("sequence_id")
    sorted_leftovers = leftovers.sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id"
    )
    return packed.where(~is_leftover).union(
        step(map_rows(sorted_leftovers, merge_leftovers, _PACKED_PIECE_SCHEMA))
    )


def build_training_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one row per sequence.

    Each row holds the ``token_ids`` and the ``piece_lengths`` needed for attention masks. A sequence is padded to
    ``capacity`` unless its length is a power of two.
    """

    def assemble_sequences(rows: Iterator[tuple]) -> Iterator[tuple]:
        for sequence_id, group in groupby(rows, itemgetter(0)):
            chunks = [np.frombuffer(ids, TOKEN_ID) for _, ids in group]
            tokens = np.concatenate(chunks).astype(np.int32)
            padding = 0 if len(tokens).bit_count() == 1 else capacity - len(tokens)
            yield sequence_id, np.pad(
                tokens, (0, padding), constant_values=pad_id
            ), list(map(len, chunks))

    sorted_pieces = pieces.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    schema = "sequence_id long, token_ids array<int>, piece_lengths array<int>"
    return map_rows(
        sorted_pieces.select("sequence_id", "ids"), assemble_sequences, schema
    )


def _tokenize_into_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int, eos_id: int
) -> Iterator[Piece]:
    itemsize = TOKEN_ID.itemsize
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()
    for batch in batches:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())
        ):
            ids = text_ids + eos_bytes
            for start in range(0, len(ids), capacity * itemsize):
                chunk = ids[start : start + capacity * itemsize]
                yield Piece(
                    doc_id,
                    start // itemsize,
                    len(chunk) // itemsize,
                    len(ids) // itemsize,
                    chunk,
                )


def _sequence_ids(pass_bit: int = 0) -> Iterator[int]:
    return count(pass_bit | TaskContext.get().partitionId() << _COUNT_BITS)


def _packed_piece_rows(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[tuple]:
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in sequence:
            yield sequence_id, offset, *piece
            offset += piece.length
