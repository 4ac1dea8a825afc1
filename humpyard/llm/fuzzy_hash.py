"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over the last seven bytes determines chunk boundaries, so an edit only affects nearby
boundaries. Each chunk contributes one signature character, and similar texts have signatures with a
small edit distance. The fingerprint format is ``block size:signature:signature at twice the size``.
The hash functions are specific to this module, so fingerprints are not compatible with other tools.

Signatures cover the whole text, so their length varies. When repeated lines or words produce a
repeating character pattern, the run is shortened in proportion to its share of the text so that it
does not dominate the signature.
"""

import re
from itertools import pairwise
from math import ceil
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

_BASE64_ALPHABET = ascii_uppercase + ascii_lowercase + digits + "+/"
_MIN_BLOCK_SIZE = 3
_SIGNATURE_LENGTH = 64
_MIN_COMMON_SUBSTRING = 5
_REPETITION_PATTERN = re.compile(
    rf"(.{{1,{_SIGNATURE_LENGTH}}}?)\1{{{_MIN_COMMON_SUBSTRING},}}+"
)
# Fibonacci hashing: an odd number near 2**64 / golden ratio distributes window hashes evenly.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def fuzzy_hash(text: Column) -> Column:
    """Compute the fingerprint of a text of any length. Null is treated as empty, giving ``3::``.

    The result depends only on the text, so equal texts and duplicate rows have equal fingerprints.
    """

    @arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_fingerprint(text.as_py() or b"") for text in texts), pa.string()
        )

    return fingerprints(text.cast("binary"))


def fuzzy_similarity(one: Column, other: Column) -> Column:
    """Score the similarity of two fingerprints from 0 to 1 (equal), or null if either is null.

    Signatures with the same block size score one minus their normalized insertion/deletion edit
    distance, and the highest score is returned. The result is 0 if the block sizes differ by more
    than a factor of two, or if the signatures have no common substring of five characters, since
    isolated characters can match by chance.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(_likeness, left.to_pylist(), right.to_pylist()), pa.float64()
        )

    return compare(one, other)


def match_text(reference: Column, text: Column) -> Column:
    """Compute a text's ``fingerprint`` and its similarity (``likeness``) to a reference fingerprint.

    Both are computed in a single Python worker.
    """

    @arrow_udf("fingerprint string, likeness double")
    def match(references: pa.Array, texts: pa.Array) -> pa.Array:
        fingerprints = [_compute_fingerprint(text.as_py() or b"") for text in texts]
        scored = zip(fingerprints, map(_likeness, references.to_pylist(), fingerprints))
        return pa.array(
            scored, pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
        )

    return match(reference, text.cast("binary"))


def _compute_fingerprint(text: bytes) -> str:
    # Read overlapping eight-byte words and drop the oldest byte to get the window ending at each byte.
    windows = np.ndarray(
        len(text), "<u8", bytes(7) + text + bytes(1), strides=1
    ) >> np.uint64(8)
    rolling_hashes = np.multiply(windows, _HASH_MULTIPLIER, out=windows)
    block_size = _MIN_BLOCK_SIZE
    while block_size * _SIGNATURE_LENGTH < len(text):
        block_size *= 2
    while (
        block_size > _MIN_BLOCK_SIZE
        and len(_find_chunk_boundaries(rolling_hashes, block_size))
        < _SIGNATURE_LENGTH // 2
    ):
        block_size //= 2
    fine_signature = _compute_signature(
        text, rolling_hashes, block_size, _SIGNATURE_LENGTH
    )
    return f"{block_size}:{fine_signature}:{_compute_signature(text, rolling_hashes, 2 * block_size, _SIGNATURE_LENGTH // 2)}"


def _find_chunk_boundaries(rolling_hashes: np.ndarray, block_size: int) -> np.ndarray:
    """Return end offsets of chunks averaging ``block_size`` bytes, a superset of those for larger sizes."""
    return np.flatnonzero(rolling_hashes >= np.uint64(2**64 - 2**64 // block_size)) + 1


def _compute_signature(
    text: bytes, rolling_hashes: np.ndarray, block_size: int, target_length: int
) -> str:
    """Hash each chunk to one character.

    Repeated runs are shortened to their share of ``target_length``, followed by a character that
    encodes the repeat count.
    """
    boundaries = [
        0,
        *_find_chunk_boundaries(rolling_hashes, block_size).tolist(),
        len(text),
    ]

    def compress_run(run: re.Match) -> str:
        pattern = run[1]
        repeats = len(run[0]) // len(run[1])
        run_bytes = boundaries[run.end()] - boundaries[run.start()]
        max_repeats = max(
            _MIN_COMMON_SUBSTRING,
            ceil(target_length * run_bytes / (len(text) * len(pattern))),
        )
        return (
            pattern * max_repeats + _BASE64_ALPHABET[repeats & 63]
            if max_repeats < repeats
            else run[0]
        )

    chunks = pairwise(boundaries)
    chunk_hashes = [
        xxh3_64_intdigest(text[start:end], block_size)
        for start, end in chunks
        if start < end
    ]
    return _REPETITION_PATTERN.sub(
        compress_run, "".join([_BASE64_ALPHABET[value & 63] for value in chunk_hashes])
    )


def _likeness(one: str | None, other: str | None) -> float | None:
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    left = _signatures_by_block_size(one)
    right = _signatures_by_block_size(other)
    return max(
        (
            _signature_similarity(left[size], right[size])
            for size in left.keys() & right
        ),
        default=0.0,
    )


def _signatures_by_block_size(fingerprint: str) -> dict[int, str]:
    block_size, fine_signature, coarse_signature = fingerprint.split(":")
    return {int(block_size): fine_signature, 2 * int(block_size): coarse_signature}


def _signature_similarity(one: str, other: str) -> float:
    if not any(
        one[i : i + _MIN_COMMON_SUBSTRING] in other
        for i in range(len(one) - _MIN_COMMON_SUBSTRING + 1)
    ):
        return 0.0
    return 1 - edit_distance(one, other) / (len(one) + len(other))


def edit_distance(one: str, other: str) -> int:
    """Count insertions and deletions using a bit-parallel longest common subsequence (Hyyrö, 2004)."""
    position_masks = {}
    for position, character in enumerate(one):
        position_masks[character] = position_masks.get(character, 0) | 1 << position
    full_mask = unmatched = (1 << len(one)) - 1
    for character in other:
        matched = unmatched & position_masks.get(character, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(other) - len(one) + 2 * unmatched.bit_count()
