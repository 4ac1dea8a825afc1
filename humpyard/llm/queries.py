"""Predefined queries that run the corpus operators.

Each takes ``(spark, data_dir)``, where the directory holds one ``<table>.parquet`` per table.
Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from humpyard.llm.embedding_dedup import cluster_embeddings
from humpyard.llm.licence_scan import scan_licences, train_licence_classifier
from humpyard.llm.packing import pack_documents, explode_sequence_pieces
from humpyard.llm.piece_codec import SentencePieceCodec
from humpyard.llm.rows import row_key
from humpyard.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, find_secrets
from humpyard.llm.simhash import cluster_by_simhash
from humpyard.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from humpyard.llm.url_filter import classify_urls
from humpyard.operators.combine import join_null_safe

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"

URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)

_HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the 20% of documents held out to measure accuracy."""
    return read_table(spark, data_dir, "labels").filter(f"NOT {_HOLDOUT_CONDITION}")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from ``URL_RULES``."""
    rules_df = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    return classify_urls(read_table(spark, data_dir, "pages"), rules_df)


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of generic ones.

    A generic span covers the whole match, so an assignment's span starts at the variable name.
    Documents that share an id are scanned independently.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", row_key().alias("key")
    )
    rules = [
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    ]
    rank = array_position(lit([rule.kind for rule in rules]), col("kind")).alias("rank")
    secrets = find_secrets(docs.selectExpr("key AS doc_id", "text"), rules).groupBy(
        "doc_id"
    )
    secrets = secrets.agg(
        sort_array(collect_list(struct("start", rank, "end", "kind")))
    )
    joined_df = join_null_safe(
        docs.drop("text"), secrets.toDF("key", "found"), ["key"], "found"
    )
    spans = coalesce("found", array())

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return joined_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return docs.select(
        "doc_id",
        expr(_HOLDOUT_CONDITION).alias("held_out"),
        model.score(col("text")).alias("score"),
    ).selectExpr("*", f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted")


def licences_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and the paragraphs that state them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, train_licence_classifier(docs))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and cluster (Hamming distance <= 2)."""
    clusters_df = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), 3, max_distance=2
    )
    return clusters_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, with reference-library parity and round-trip checks."""
    codec = SentencePieceCodec(spark, vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    docs = read_table(spark, data_dir, "documents")
    encoded_df = docs.select("doc_id", codec.encode(col("text")).alias("encoded"))
    return encoded_df.select(
        "doc_id", size("encoded.ids").alias("n_tokens"), "encoded.*"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in cost-balanced sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return explode_sequence_pieces(
        pack_documents(docs, vocabulary_path(WORD_VOCABULARY_FILE))
    ).drop("ids")
