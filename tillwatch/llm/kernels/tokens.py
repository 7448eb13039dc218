"""Encode whole texts as token ids using any tokenizer from the ``tokenizers`` library."""

import os
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID = np.dtype("<u4")

_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 130

# A byte-level vocabulary maps these unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]
_LATIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON from ``path``, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``.

    The file is read on the driver and its contents are serialized with the tasks.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, packed as ``TOKEN_ID`` bytes.

    Byte-level tokenizers never merge across word boundaries. For these, texts are split at word boundaries and
    each distinct chunk is encoded once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids for each of the UTF-8 ``texts``."""
        can_split = _splits_at_words(self._tokenizer)
        use_fast_path = [
            can_split and bool(text) and not any(token in text for token in self._added)
            for text in texts
        ]
        fast_results = iter(
            self._encode_by_words(
                [text for text, fast in zip(texts, use_fast_path) if fast]
            )
        )
        return [
            next(fast_results) if fast else self._encode_whole(text)
            for text, fast in zip(texts, use_fast_path)
        ]

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        if not texts:
            return []
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        boundaries = _find_word_boundaries(
            np.frombuffer(joined, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        cache_get = self._remembered.get
        encoded = [
            cache_get(chunk) or self._learn(chunk)
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        _, offsets, ids = (
            pa.array(encoded, pa.large_binary()).take(chunks.indices).buffers()
        )
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(boundaries, text_offsets)
        ].tolist()
        return [
            ids[start:end].to_pybytes()
            for start, end in zip(id_offsets, id_offsets[1:])
        ]

    def _learn(self, chunk: bytes) -> bytes:
        if _LATIN_WORD.fullmatch(chunk):
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(
                        chunk.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            )
        else:
            ids = self._encode_whole(chunk)
        # Frequent words appear early, so skipping inserts once the cache is full has little effect on the hit rate.
        if self._remembered_bytes < _MAX_CACHE_BYTES:
            self._remembered[chunk] = ids
            self._remembered_bytes += len(chunk) + len(ids) + _BYTES_PER_ENTRY
        return ids

    def _encode_whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    return is_byte_level and tokenizer.normalizer is None


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level regex always splits: before a word and after a run of ASCII letters."""
    is_letter = (data | 0x20) - ord("a") < 26
    # No character with a UTF-8 lead byte from 0xC3 to 0xDF is whitespace.
    starts_word = is_letter | (data - 0xC3 <= 0xDF - 0xC3)
    starts_word[text_offsets[:-1]] = False
    newline_before_word = (data[:-1] == ord("\n")) & starts_word[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = newline_before_word | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[:-2] |= newline_before_word | (
        (data[:-1] == ord(" ")) & starts_word[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
