"""Brute-force reference implementations used to verify the operators."""

import hashlib
import os
import re
from collections import Counter
from collections.abc import Sequence
from functools import cache

import xxhash
from tokenizers import Tokenizer


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows_of(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def exact_repeats(rows: Sequence[tuple], min_length: int = 100) -> list[tuple]:
    def corpus_sort_key(key: tuple) -> tuple:
        return key[0] is None, key[0], xxhash.xxh64_intdigest(key[1], 42) ^ 2**63

    keys = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(keys), key=corpus_sort_key):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if text[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(text[start : start + min_length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(text),
            sum(removed_mask),
            len(re.findall(b"\1+", removed_mask)),
            sha256(deduplicated),
        )
    return [results[key] for key in keys]


def simhash(text: str | None) -> int:
    words = split_words(ascii_lower(text))
    shingles = windows_of(words, min(4, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_groups(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, frozenset[int]]:
    clusters, unvisited = {}, set(fingerprints)
    while unvisited:
        cluster = [unvisited.pop()]
        for fingerprint in cluster:
            neighbors = {
                other
                for other in unvisited
                if ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            cluster += neighbors
        clusters |= dict.fromkeys(cluster, frozenset(cluster))
    return clusters


def near_duplicates(rows: Sequence[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text, *_ in rows]
    clusters = hamming_groups([fingerprint for _, fingerprint in doc_fingerprints], 4)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(clusters[fingerprint], doc_id)
    return [
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(clusters[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def baseline_quality_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows_of(words, 5)
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def contamination(
    rows: Sequence[tuple], benchmark_items: Sequence[tuple]
) -> list[tuple]:
    def extract_normalized_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram, results = {}, []
    for item_id, text in benchmark_items:
        words = extract_normalized_words(text)
        for ngram in windows_of(words, min(10, len(words))) if words else []:
            item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in rows:
        words = extract_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows_of(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                sha256(",".join(sorted(map(str, matched_ids)))),
                bool(matched_positions),
            )
        )
    return results


def baseline_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card_number(match: str) -> bool:
        luhn_terms = [
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(match)[::-1])
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]
