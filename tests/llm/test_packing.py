import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.builders import (
    document,
    edge_case_documents,
    random_text,
    read_table_rows,
    table,
    write_table,
)
from tillwatch.llm.kernels.tokens import Encoder, read_tokenizer
from tillwatch.llm.packing import (
    BestFitPacker,
    Piece,
    pack_documents,
    build_training_sequences,
)
from tillwatch.llm.queries import sequence_packing

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'1aZéß×÷  \x1c\x85漢́\U0001f600<",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
]


def as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [as_bytes(brute_force.token_ids(text)) for text in texts]
    assert encoder.encode([text.encode() for text in texts]) == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    filename = "word_bpe_49k.json"
    text = "Mixed CASE,  and\nspace"
    encoder = Encoder(
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    )
    expected = (
        brute_force.tokenizer(filename).encode(text, add_special_tokens=False).ids
    )
    assert encoder.encode([text.encode()]) == [as_bytes(expected)]


def test_packer_uses_best_fit_and_evicts_fullest_sequence():
    def get_piece_lengths(sequences):
        return [[piece.length for piece in sequence] for sequence in sequences]

    packer = BestFitPacker(capacity=10, limit=2)
    closed_sequences = packer.pack(
        Piece(0, 0, length, length, b"") for length in [5, 7, 2, 10, 6, 4, 8]
    )
    assert get_piece_lengths(closed_sequences) == [[10], [7, 2], [6, 4]]
    assert get_piece_lengths(packer.leftovers()) == [[8], [5]]


def assert_packed(pieces: list, rows: list[tuple]) -> float:
    """Assert that every token is in exactly one piece and sequences have no gaps. Return the padding fraction."""
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*brute_force.token_ids(text), 0]
        for start in range(0, len(ids), 1024):
            chunk = ids[start : start + 1024]
            expected[
                doc_id, start, len(chunk), zlib.crc32(as_bytes(chunk)), len(ids)
            ] += 1
    assert Counter(tuple(piece[:5]) for piece in pieces) == expected
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= 1024
    return 1 - sum(piece.length for piece in pieces) / (1024 * len(sequences))


@pytest.mark.side_by_side
def test_packs_entire_sample_corpus_with_low_padding(spark, data_dirs):
    pieces = sequence_packing(spark, data_dirs["sample"]).collect()
    assert (
        assert_packed(pieces, read_table_rows(data_dirs["sample"], "documents")) < 0.02
    )


@pytest.mark.side_by_side
def test_packs_all_edge_case_rows(spark, tmp_path):
    pieces = sequence_packing(
        spark, write_table(tmp_path, "documents", edge_case_documents())
    ).collect()
    assert_packed(pieces, edge_case_documents())


@pytest.mark.side_by_side
def test_merges_partial_sequences_across_partitions(spark, tmp_path):
    documents = table(
        spark, tmp_path, "documents", [document(doc_id, "a b c") for doc_id in range(4)]
    ).repartition(4)
    (sequence,) = build_training_sequences(pack_documents(documents)).collect()
    assert sequence.token_ids == [*brute_force.token_ids("a b c"), 0] * 4
    assert sequence.piece_lengths == [4] * 4


@pytest.mark.side_by_side
def test_sequences_decode_to_original_texts_with_low_open_sequence_limit(
    spark, tmp_path
):
    texts = [random_text(seed, 1 + seed % 12) for seed in range(200)]
    documents = table(
        spark, tmp_path, "documents", [document(*row) for row in enumerate(texts)]
    )
    decoded = []
    for sequence in build_training_sequences(
        pack_documents(documents, capacity=60, open_sequences=3), 60, 7
    ).collect():
        offsets = list(accumulate(sequence.piece_lengths, initial=0))
        assert sequence.token_ids[offsets[-1] :] == (
            [] if offsets[-1].bit_count() == 1 else [7] * (60 - offsets[-1])
        )
        decoded += [
            brute_force.tokenizer().decode(sequence.token_ids[start : end - 1])
            for start, end in zip(offsets, offsets[1:])
        ]
    assert sorted(decoded) == sorted(texts)
