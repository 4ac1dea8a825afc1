"""SentencePiece encoding and decoding of text columns, built on the ``tokenizers`` library.

Segmentation is slow and text is repetitive, so each batch is split at boundaries that no vocabulary
piece can span, and only fragments missing from the worker's cache go to the library's thread pool.
As a parity check, the reference ``sentencepiece`` library also encodes those fragments and
normalises each full text, so both normalisation and segmentation are verified.
"""

import os
from array import array
from collections.abc import Iterator
from functools import partial
from operator import eq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from humpyard.llm.batches import (
    from_byte_buffer,
    to_byte_buffer,
    evict_if_full,
    cache_per_worker,
    iter_slices,
)
from humpyard.llm.piece_model import SPACE_MARKER, PieceType, PieceModel

_ENCODED_TYPE = pa.struct(
    {"ids": pa.list_(pa.int32()), "parity": pa.bool_(), "round_trip": pa.bool_()}
)
_FRAGMENT_CACHE_SIZE = 600_000
_MAX_CACHED_FRAGMENT_LENGTH = 48
# Appending this to a model file disables its character map, dummy prefix and whitespace collapsing.
_IDENTITY_NORMALIZER_PROTO = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


class SentencePieceCodec:
    """Column functions that encode and decode with a unigram or BPE model, without a shuffle.

    Each reads a single column, so duplicate rows and other columns have no effect. ``threads`` is
    the number of segmentation threads per worker, unless the worker sets ``RAYON_NUM_THREADS``.
    """

    def __init__(self, spark: SparkSession, model_path: str, threads: int = 2):
        content = Path(model_path).read_bytes()
        self.vocabulary = [piece.text for piece in PieceModel.parse(content).pieces]
        self._encoder = cache_per_worker(spark, partial(_Encoder, content, threads))
        self._decoder = cache_per_worker(
            spark, lambda: _Decoder(PieceModel.parse(content))
        )

    def encode(self, text: Column) -> Column:
        """Encode each text into a struct of token ``ids`` and two validation flags.

        ``parity`` is true if the sentencepiece library agrees, and ``round_trip`` is true if the
        ids decode to the original text. Null and empty texts yield no ids. Control piece names in
        the input are treated as plain text.
        """
        get_encoder = self._encoder

        @arrow_udf(from_arrow_type(_ENCODED_TYPE))
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from map(get_encoder().encode, iter_slices(texts))

        return encode_pieces(text)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text; a null or empty array yields an empty string.

        Control ids are dropped, null and out-of-vocabulary ids become the unknown marker, and
        invalid UTF-8 bytes become the replacement character. The space marker decodes to a space.
        """
        get_decoder = self._decoder

        @arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            texts = (
                text
                for id_slice in iter_slices(id_lists)
                for text in get_decoder().decode(id_slice)
            )
            return pa.array(texts, pa.string())

        return decode_pieces(ids)


class _Encoder:
    def __init__(self, content: bytes, threads: int):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = PieceModel.parse(content)
        self._normalizer = model.normalizer()
        self._segmenter = model.segmenter()
        self._original = SentencePieceProcessor(
            model_proto=content + _IDENTITY_NORMALIZER_PROTO
        )
        self._normalize_as_original = SentencePieceProcessor(
            model_proto=content
        ).normalize
        self._separable = _separable_byte_pairs(model)
        self._decoder = _Decoder(model)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.fill_null("").to_pylist()
        normalized, expected = (
            pc.replace_substring(
                pa.array(map(normalize, raw_texts), pa.string()), SPACE_MARKER, " "
            )
            for normalize in (
                self._normalizer.normalize_str,
                self._normalize_as_original,
            )
        )
        data, text_starts = to_byte_buffer(normalized)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, is_mismatch = self._segment(fragments.dictionary.to_pylist())

        packed_ids, id_starts = to_byte_buffer(ids.take(fragments.indices))
        fragment_offsets = np.searchsorted(boundaries, text_starts)
        mismatch_offsets = np.searchsorted(
            np.flatnonzero(is_mismatch[fragments.indices.to_numpy()]), fragment_offsets
        )
        id_lists = pa.ListArray.from_arrays(
            id_starts[fragment_offsets] // 4, packed_ids.view(np.int32)
        )
        round_trip = pa.array(
            map(eq, self._decoder.decode(id_lists), raw_texts), pa.bool_()
        )
        parity = pc.and_(pc.equal(normalized, expected), np.diff(mismatch_offsets) == 0)
        return pa.StructArray.from_arrays(
            [id_lists, parity, round_trip], fields=_ENCODED_TYPE
        )

    def _segment(self, fragments: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return each fragment's packed ids and a mask of where the two libraries disagree."""
        evict_if_full(self._known, _FRAGMENT_CACHE_SIZE)
        ids = list(map(self._known.get, fragments))
        is_mismatch = np.zeros(len(fragments), bool)
        cache_misses = [idx for idx, cached in enumerate(ids) if cached is None]
        texts = [fragments[idx].decode() for idx in cache_misses]
        encoded = (
            encoding.ids for encoding in self._segmenter.encode_batch_fast(texts)
        )
        for idx, actual, expected in zip(
            cache_misses, encoded, self._original.encode(texts, num_threads=1)
        ):
            ids[idx] = array("i", actual).tobytes()
            if actual != expected:
                is_mismatch[idx] = True
            elif len(fragments[idx]) <= _MAX_CACHED_FRAGMENT_LENGTH:
                self._known[fragments[idx]] = ids[idx]
        return pa.array(ids, pa.large_binary()), is_mismatch


class _Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = pa.array(model.surfaces(), pa.large_binary())
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        self._squeezes = model.squeezes_spaces
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        self._has_prefix = [
            strip_prefix and piece.text.startswith(SPACE_MARKER)
            for piece in model.pieces
        ]

    def decode(self, id_lists: pa.Array) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, starts = to_byte_buffer(self._surfaces.take(ids))
        ends = starts[np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())]
        texts = []
        for start, end in zip([0, *ends], ends):
            for token_idx in range(
                np.searchsorted(starts, start, "right") - 1, len(ids)
            ):
                if (
                    starts[token_idx] != start
                    or start == end
                    or not self._has_prefix[ids[token_idx]]
                ):
                    break
                start += 1
                if not self._squeezes:
                    break
            texts.append(_decode_utf8(data[start:end].tobytes()))
        return texts


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _separable_byte_pairs(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split.

    A split never falls inside a character, a piece or a run of unknown text.
    """
    separable = np.zeros((256, 256), bool)
    separable[:, np.r_[0:0x80, 0xC0:0x100] if model.byte_fallback else ord(" ")] = True
    for piece, surface in zip(model.pieces, model.surfaces()):
        if piece.kind in (PieceType.NORMAL, PieceType.USER_DEFINED):
            separable[list(surface[:-1]), list(surface[1:])] = False
    return separable
