"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from humpyard.llm import queries
from tests.helpers import values
from tests.llm.corpus import documents, edge_case_rows, generate_text


def write_dataset(spark, output_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n + 10, 40) + " you stupid loser" * (n < 10))
        for n in range(60)
    ]
    rows += [
        (60, rows[20][1].replace(" ", "\n")),
        (61, "the token: madeup-0123456789 stays out"),
    ]
    dataset_dir = write_dataset(
        spark,
        tmp_path,
        rows + edge_case_rows(),
        [(n, int(n < 10)) for n in range(5, 40)],
    )
    pieces_df = corpus_pipeline.run(spark, dataset_dir)
    retained_doc_ids = values(pieces_df.filter("start = 0"), "doc_id")
    assert retained_doc_ids == [*range(10, 60), 61, 901, 904, 905, 907, None]
    ids = b"".join(
        piece_ids
        for _, piece_ids in values(pieces_df.filter("doc_id = 61"), "start", "ids")
    )
    tokenizer = Tokenizer.from_file(
        queries.vocabulary_path(queries.WORD_VOCABULARY_FILE)
    )
    expected = tokenizer.encode("the token: [REDACTED] stays out").ids
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 2]


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [], [])).isEmpty()
