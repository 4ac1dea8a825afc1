"""Training corpus pipeline: toxicity filtering, near-deduplication, secret redaction and packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from humpyard.llm.packing import pack_documents, explode_sequence_pieces
from humpyard.llm.queries import (
    WORD_VOCABULARY_FILE,
    read_table,
    training_labels,
    vocabulary_path,
)
from humpyard.llm.secret_scan import redact_secrets
from humpyard.llm.simhash import drop_near_duplicates
from humpyard.llm.toxicity import drop_toxic, fit_toxicity
from humpyard.scratch import Scratch


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on ``docs`` and the dataset's labels, and drop the rows it flags.

    Null and empty texts, null ids and duplicate rows are scored like any other row.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder. All rows are kept; those without secrets are unchanged."""
    return redact_secrets(docs)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with its token ids.

    Null texts are treated as empty.
    """
    return explode_sequence_pieces(
        pack_documents(docs, vocabulary_path(WORD_VOCABULARY_FILE))
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("simhash_near_dedup", without_near_duplicates),
    ("secret_scans", without_secrets),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the dataset's documents, materializing each stage's output."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
