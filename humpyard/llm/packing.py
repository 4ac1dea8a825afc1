"""Pack documents into training sequences with minimal padding and balanced compute cost.

With intra-document attention masking, a piece of n tokens costs ``n + n * n / break_even``: a
linear term for the dense layers and a quadratic term for attention. Sequences of equal length can
therefore vary widely in cost, and each training step waits for its most expensive sequence.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from humpyard.llm.batches import cache_per_worker, iter_slices
from humpyard.llm.token_ids import TextEncoder

TOKEN_ID_BYTES = 4

_CHUNK_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "doc_tokens", "copy")}
    | {"ids": pa.binary()}
)
_PIECE_TYPE = pa.struct(
    {name: pa.int64() for name in ("doc_id", "start", "length", "doc_tokens", "offset")}
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "n_tokens": pa.int64(),
        "padding": pa.int64(),
        "cost": pa.float64(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    ``break_even`` is the piece length at which attention costs as much as the rest of the model. A
    document that fits in no sequence is split to fill gaps of at least ``shortest_cut`` tokens.
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    break_even: int = 12_288
    shortest_cut: int = 16

    def cost(self, n_tokens: int) -> float:
        return n_tokens + n_tokens * n_tokens / self.break_even

    def padding(self, n_tokens: int) -> int:
        """Return the padding needed to reach capacity, or 0 if the length is a power of two."""
        return 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Tokenize and pack documents into one row per sequence, emitting each token exactly once.

    ``token_ids`` holds the padded sequence as little-endian 32-bit integers. ``pieces`` lists the
    document spans in order: ``length`` tokens from ``start`` in the document, stored at ``offset``
    in the sequence. Sequence ids are unique but not consecutive.

    ``config.end_id`` is appended to every document, so a null or empty text yields one token. Texts
    longer than a sequence are split. Duplicate rows are packed once per occurrence, null ids are
    preserved, and other columns are ignored.

    Chunks of at most one sequence are hash-partitioned into shards of about ``shard_bytes`` of
    text, and each shard is packed independently. This shuffles the token ids only once, avoids skew
    from large sources or long documents, and breaks ties by content rather than input order.
    """
    texts_df = docs_df.selectExpr(
        "CAST(doc_id AS LONG)", "CAST(coalesce(text, '') AS BINARY) AS text"
    )
    total_bytes = (
        texts_df.select(F.sum(octet_length("text").cast("long") + 128)).first()[0] or 0
    )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs_df.sparkSession, partial(TextEncoder, tokenizer_json)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _chunk_documents(batches, get_encoder(), config)

    def pack(chunks: pa.Table) -> pa.Table:
        return _pack_shard(chunks, config)

    shard = expr(
        f"pmod(xxhash64(doc_id, start, copy, ids), {total_bytes // shard_bytes + 1})"
    )
    return (
        texts_df.mapInArrow(tokenize, from_arrow_schema(_CHUNK_SCHEMA))
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def explode_sequence_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token ``ids`` and their CRC-32."""
    ids_expr = f"substring(token_ids, int({TOKEN_ID_BYTES} * offset + 1), int({TOKEN_ID_BYTES} * length))"
    return sequences_df.selectExpr(
        "sequence_id", "token_ids", "inline(pieces)"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32({ids_expr}) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"{ids_expr} AS ids",
    )


def pack_balanced(
    lengths: Sequence[int], config: PackingConfig
) -> list[list[tuple[int, int, int]]]:
    """Greedily assign items, longest first, to the lowest-cost sequence with enough free space.

    Returns the (item index, start, length) parts of each sequence. Starts with the minimum number
    of sequences that could hold all items, and adds one only when an item fits nowhere and every
    gap is smaller than ``config.shortest_cut``.
    """
    sequences = [[] for _ in range(-(-sum(lengths) // config.capacity))]
    cost_heap = [(0.0, seq_idx, config.capacity) for seq_idx in range(len(sequences))]
    free_space_heap = []
    pending = sorted((-length, item_idx, 0) for item_idx, length in enumerate(lengths))
    while pending:
        neg_size, item_idx, start = heapq.heappop(pending)
        length = -neg_size
        while free_space_heap and -free_space_heap[0][0] >= length:
            neg_size, seq_idx, cost = heapq.heappop(free_space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_size))
        if cost_heap:
            cost, seq_idx, free_space = heapq.heappop(cost_heap)
        elif -free_space_heap[0][0] >= config.shortest_cut:
            neg_size, seq_idx, cost = heapq.heappop(free_space_heap)
            free_space = -neg_size
            heapq.heappush(pending, (free_space - length, item_idx, start + free_space))
            length = free_space
        else:
            cost, seq_idx, free_space = 0.0, len(sequences), config.capacity
            sequences.append([])
        sequences[seq_idx].append((item_idx, start, length))
        heapq.heappush(
            free_space_heap, (length - free_space, seq_idx, cost + config.cost(length))
        )
    return sequences


def _chunk_documents(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, config: PackingConfig
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk documents, salting duplicate rows with a ``copy`` number to avoid skew."""
    eos = config.end_id.to_bytes(TOKEN_ID_BYTES, "little")
    chunk_bytes = config.capacity * TOKEN_ID_BYTES
    copy_counts = Counter()
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_slices(batch["text"]):
            chunks = []
            for text, doc_id in zip(texts.to_pylist(), doc_ids):
                ids = encoder.encode(text) + eos
                copy_counts[key := (doc_id, crc32(ids))] += 1
                chunks += [
                    (
                        doc_id,
                        pos // TOKEN_ID_BYTES,
                        len(ids) // TOKEN_ID_BYTES,
                        copy_counts[key],
                        ids[pos : pos + chunk_bytes],
                    )
                    for pos in range(0, len(ids), chunk_bytes)
                ]
            yield pa.record_batch(list(zip(*chunks)), schema=_CHUNK_SCHEMA)


def _pack_shard(chunks: pa.Table, config: PackingConfig) -> pa.Table:
    sort_keys = ("doc_id", "start", "doc_tokens", "ids")
    chunks = chunks.sort_by([(name, "ascending") for name in sort_keys])
    doc_ids, starts, doc_tokens, ids = (chunks[name].to_pylist() for name in sort_keys)
    first_id = chunks["shard"][0].as_py() << 32
    pad = config.pad_id.to_bytes(TOKEN_ID_BYTES, "little")
    rows = []
    for seq_idx, parts in enumerate(
        pack_balanced([len(chunk) // TOKEN_ID_BYTES for chunk in ids], config)
    ):
        n_tokens, pieces, buffers = 0, [], []
        for chunk_idx, start, length in parts:
            pieces.append(
                (
                    doc_ids[chunk_idx],
                    starts[chunk_idx] + start,
                    length,
                    doc_tokens[chunk_idx],
                    n_tokens,
                )
            )
            buffers.append(
                ids[chunk_idx][
                    start * TOKEN_ID_BYTES : (start + length) * TOKEN_ID_BYTES
                ]
            )
            n_tokens += length
        padding = config.padding(n_tokens)
        cost = sum(config.cost(length) for *_, length in parts)
        token_ids = b"".join([*buffers, pad * padding])
        rows.append((first_id + seq_idx, token_ids, n_tokens, padding, cost, pieces))
    return pa.table(list(zip(*rows)), schema=_SEQUENCE_SCHEMA)
