"""Helpers for processing text as Arrow arrays in Python workers."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory`` once per Python worker and caches the result."""
    broadcast_cache = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Tool:
        cache = broadcast_cache.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["recipe"])()
        return cache["tool"]

    return get_or_create


def evict_if_full(cache: dict, max_size: int) -> None:
    """Evict the newer half of a full cache. Frequent keys tend to be inserted early, so are kept."""
    for _ in range(len(cache) - max_size // 2 if len(cache) >= max_size else 0):
        cache.popitem()


def iter_slices(values: pa.Array, target_size: int = 2**21) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts or lists, about ``target_size`` bytes or elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
        // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]
    # Workers are reused across tasks, and Arrow would otherwise retain each worker's peak memory.
    pa.default_memory_pool().release_unused()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def tokenize_words(texts: pa.Array) -> pa.Array:
    """Split each text into lowercase alphanumeric tokens, or one empty token if it has none."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    data, offsets = to_byte_buffer(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    normalized = from_byte_buffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), offsets
    )
    return pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(normalized.cast(pa.string()))
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative values. Faster than ``np.unique`` on large arrays."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]
