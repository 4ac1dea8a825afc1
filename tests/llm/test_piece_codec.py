"""Tests for SentencePiece encoding and decoding against the reference library."""

import struct
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from humpyard.llm import queries
from humpyard.llm.piece_codec import SentencePieceCodec
from humpyard.llm.piece_model import PieceType, PieceModel
from tests.llm.corpus import documents, edge_case_rows, read_stored_texts

TEXT_FRAGMENTS = [
    *"the a b ab é 🚂 日本 12 ▁ <s> .".split(),
    " ",
    "  ",
    " " * 19,
    "\n",
    "\t",
]
TEXTS = ["".join(Random(n).choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(500)]


def encode_proto_field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_unigram_model(byte_fallback, extra_pieces=()):
    """Return a serialised unigram model with a synthetic vocabulary and default normalisation."""
    rng = Random(1)
    words = ["▁", "a", "b", "t", "h", "e", "ab", "ba", "▁a", "the", "▁the", "abab", "."]
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        ("</s>", PieceType.CONTROL),
        *extra_pieces,
    ]
    pieces += [
        (f"<0x{byte:02X}>", PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(word, PieceType.NORMAL) for word in words]
    entries = [
        encode_proto_field(1, text.encode())
        + struct.pack("<BfBB", 21, -rng.uniform(2, 9), 24, piece_type)
        for text, piece_type in pieces
    ]
    trainer_spec = encode_proto_field(2, b"\x98\x02" + bytes([byte_fallback]))
    return b"".join(encode_proto_field(1, entry) for entry in entries) + trainer_spec


def character_map():
    """Return the serialised NFKC normaliser. Appending it to a model file overrides the model's own."""
    return SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_model_proto()


@pytest.fixture(
    params=[
        "bpe",
        "bpe with user pieces",
        "unigram",
        "unigram with byte fallback",
        "unigram with byte fallback and user pieces",
        "unigram with byte fallback and a character map",
    ]
)
def model_path(request, tmp_path):
    if "bpe" in request.param:
        model_bytes = Path(
            queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
        ).read_bytes()
    else:
        model_bytes = build_unigram_model("fallback" in request.param)
    for text in ("12", "日本", "▁🚂") if "user pieces" in request.param else ():
        model_bytes += encode_proto_field(
            1,
            encode_proto_field(1, text.encode()) + bytes([24, PieceType.USER_DEFINED]),
        )
    (tmp_path / "model").write_bytes(
        model_bytes + (character_map() if "map" in request.param else b"")
    )
    return str(tmp_path / "model")


def test_edge_case_encoding_and_decoding_match_reference(spark, model_path):
    codec = SentencePieceCodec(spark, model_path)
    reference = SentencePieceProcessor(model_path)
    docs = documents(spark, [*enumerate(TEXTS), *edge_case_rows()])
    encoded_df = docs.withColumn("own", codec.encode(col("text"))).select(
        "text", "own.*"
    )
    rows = encoded_df.withColumn("decoded", codec.decode(col("ids"))).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.ids, row.parity) == (
            reference.encode(row.text or ""),
            True,
        ), row.text
        assert row.decoded == reference.decode(row.ids)
        assert row.round_trip == (row.decoded == (row.text or ""))
    assert documents(spark, []).select(codec.encode(col("text"))).collect() == []


def test_decoding_arbitrary_ids_matches_reference(spark):
    path = queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    sample_ids = [0, 1, 2, 35, 198, 231, *range(259, 290)]
    id_lists = [Random(n).choices(sample_ids, k=n % 9) for n in range(300)]
    ids_df = spark.createDataFrame(
        zip([*id_lists, None, [None, 10**6]]), "ids array<int>"
    )
    actual = [
        text
        for (text,) in ids_df.select(
            SentencePieceCodec(spark, path).decode(ids_df.ids)
        ).collect()
    ]
    assert actual == [*map(SentencePieceProcessor(path).decode, id_lists), "", " ⁇  ⁇ "]


def test_parity_check_detects_incorrectly_rebuilt_model(spark, monkeypatch):
    monkeypatch.setattr(PieceModel, "_merges", lambda model: [])
    codec = SentencePieceCodec(
        spark, queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    docs = documents(spark, enumerate(["1", "1 the", ""]))
    rows = docs.select(codec.encode(col("text")).parity).collect()
    assert [parity for (parity,) in rows] == [True, False, True]


def test_parity_check_detects_normalisation_differences(spark, tmp_path):
    (path := tmp_path / "model").write_bytes(
        build_unigram_model(True) + character_map()
    )
    plain_texts = [
        "ｔｈｅ ﬁ ①",
        "a\N{NO-BREAK SPACE}\tb",
        "e\u0301",
        "\u1ec7 \ud55c",
        "\x01",
    ]
    # The libraries disagree when a mapped character is followed by a combining mark.
    combining_texts = ["ａ\u0334", "e\u0323\u0302"]
    docs = documents(spark, enumerate(plain_texts + combining_texts))
    rows = docs.select(
        SentencePieceCodec(spark, str(path)).encode(col("text"))
    ).collect()
    expected = SentencePieceProcessor(str(path)).encode(plain_texts + combining_texts)
    matches_reference = [
        encoded.ids == ids for (encoded,), ids in zip(rows, expected, strict=True)
    ]
    assert [encoded.parity for (encoded,) in rows] == matches_reference
    assert matches_reference == [
        text in plain_texts for text in plain_texts + combining_texts
    ]


def test_rejects_unsupported_and_corrupt_models():
    for model_bytes in (
        build_unigram_model(False, [("<x>", PieceType.UNUSED)]),
        b"\x0a\xff",
        b"",
    ):
        with pytest.raises(ValueError):
            PieceModel.parse(model_bytes)


def test_dataset_documents_round_trip_exactly(spark, data_dir):
    texts = read_stored_texts(data_dir)
    rows = queries.sentencepiece_ids(spark, data_dir).collect()
    reference = SentencePieceProcessor(
        queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    expected = {doc_id: reference.encode(text or "") for doc_id, text in texts.items()}
    assert {row.doc_id: row.ids for row in rows} == expected
    assert all(row.parity and row.round_trip for row in rows)
