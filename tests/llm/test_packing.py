"""Tests that sequence packing preserves every token, needs little padding and balances cost."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from humpyard.llm import queries
from humpyard.llm.packing import (
    PackingConfig,
    pack_balanced,
    pack_documents,
    explode_sequence_pieces,
)
from humpyard.llm.token_ids import TextEncoder
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, generate_text, read_stored_texts


@pytest.fixture(scope="module")
def path():
    return queries.vocabulary_path(queries.WORD_VOCABULARY_FILE)


def encode(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    fragments = "It 's 'LL a é e\u0301 \u0301 İ ΑΣ ß . !! , 12 🚂 <|endoftext|> <|ENDOFTEXT|>".split()
    fragments += [" ", " ", "\n", "\x0b", "\x1c", "\u00a0", "\0", "x" * 60]
    texts = ["".join(Random(n).choices(fragments, k=n % 12)) for n in range(4000)]
    path = queries.vocabulary_path(name)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    actual = [
        np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() for text in texts
    ]
    assert actual == encode(path, texts)


@given(st.lists(st.integers(1, 100), max_size=60))
def test_balanced_packing_assigns_each_token_once_within_capacity(lengths):
    sequences = pack_balanced(lengths, PackingConfig(capacity=100))
    packed_tokens = [
        (item, start + n)
        for sequence in sequences
        for item, start, size in sequence
        for n in range(size)
    ]
    assert sorted(packed_tokens) == [
        (item, n) for item, size in enumerate(lengths) for n in range(size)
    ]
    assert all(0 < sum(size for *_, size in sequence) <= 100 for sequence in sequences)


def test_prefers_lowest_cost_sequence_over_least_filled():
    sequences = pack_balanced(
        [60, 35, 30, 10], PackingConfig(capacity=100, break_even=10)
    )
    assert [[item for item, *_ in sequence] for sequence in sequences] == [
        [0],
        [1, 2, 3],
    ]


def test_edge_case_rows_are_fully_packed_and_padded(spark, path):
    rows = edge_case_rows()
    config = PackingConfig(capacity=512, pad_id=7)
    actual = Counter()
    for sequence in pack_documents(
        documents(spark, rows), path, config, 2**17
    ).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert (
            ids[sequence.n_tokens :] == [7] * sequence.padding
            and len(ids).bit_count() == 1
        )
        for doc_id, start, length, _, offset in sequence.pieces:
            actual.update(
                (doc_id, *indexed_token)
                for indexed_token in enumerate(ids[offset:][:length], start)
            )
    doc_ids, texts = zip(*rows)
    expected = zip(doc_ids, encode(path, texts))
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate([*ids, 2])
    )
    assert pack_documents(documents(spark, []), path).isEmpty()


def test_result_is_independent_of_partitioning(spark, path):
    docs = documents(spark, [(n, generate_text(n % 50, n)) for n in range(200)])
    single_partition_df, multi_partition_df = (
        pack_documents(docs.repartition(n), path, shard_bytes=2**16) for n in (1, 5)
    )
    assert_same_rows(
        explode_sequence_pieces(single_partition_df),
        explode_sequence_pieces(multi_partition_df),
    )


def test_dataset_is_packed_with_high_utilisation(spark, data_dir, path):
    texts = read_stored_texts(data_dir)
    pieces = queries.packed_pieces(spark, data_dir).collect()
    ids_by_doc = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(texts, encode(path, texts.values()))
    }
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.97 * 4096 * len(sequence_lengths)
