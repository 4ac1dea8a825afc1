"""Learn a lexicon of toxic words and word stems from a bounded sample of documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from humpyard.llm.batches import distinct, tokenize_words, iter_slices
from humpyard.llm.voters import LabelingFunction
from humpyard.scratch import Scratch

_COUNT_COLUMNS = ("uses", "toxic_uses", "documents", "toxic_documents")
_STEM_LENGTHS = range(4, 8)
_MAX_WORD_LENGTH = 40

_MIN_TOXIC_DOCUMENTS = 2
_MIN_PRECISION = 0.7
_HIGH_PRECISION = 0.97
# About one term in 100,000 reaches the first threshold by chance. The document-level threshold
# prevents a few long documents from skewing the result for a whole language or topic.
_MIN_LOG_LIKELIHOOD_RATIO = 11.5
_MIN_DOCUMENT_LOG_LIKELIHOOD_RATIO = 1.5


def select_toxic_terms(sample_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the top ``max_terms`` toxic terms by log-likelihood ratio, with their precision.

    ``sample_df`` needs a ``text`` column and a ``toxic`` probability column. Within a document, a
    stem is counted once per distinct word that starts with it, so related rare words are pooled.
    """
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    with Scratch(sample_df.sparkSession) as scratch:
        counts_df = scratch.keep(
            sample_df.selectExpr("text", "toxic > 0.5 AS toxic")
            .mapInArrow(_count_terms, schema)
            .groupBy("term")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .filter(f"documents >= {_MIN_TOXIC_DOCUMENTS}")
        )
        base_rate = (
            counts_df.select(F.sum("toxic_uses") / F.sum("uses")).first()[0] or 0.0
        )
        ranked_df = (
            counts_df.selectExpr("*", "toxic_uses / (uses + 1) AS precision")
            .filter(f"toxic_documents >= {_MIN_TOXIC_DOCUMENTS}")
            .filter(col("precision") >= max(_MIN_PRECISION, base_rate))
            .filter(
                _log_likelihood_ratio("uses", base_rate) >= _MIN_LOG_LIKELIHOOD_RATIO
            )
            .filter(
                _log_likelihood_ratio("documents", base_rate)
                >= _MIN_DOCUMENT_LOG_LIKELIHOOD_RATIO
            )
            .orderBy(_log_likelihood_ratio("uses", base_rate).desc(), "term")
        )
        return {row.term: row.precision for row in ranked_df.limit(max_terms).collect()}


def learn_labeling_functions(
    sample_df: DataFrame, max_terms: int
) -> list[LabelingFunction]:
    """Build labeling functions from the toxic terms in a labelled sample.

    Most of these terms also have benign uses, so the functions require different match counts.
    """
    precisions = select_toxic_terms(sample_df, max_terms)
    terms = tuple(precisions)
    high_precision_terms = tuple(
        term for term in terms if precisions[term] >= _HIGH_PRECISION
    )
    return [
        LabelingFunction("learnt_certain", 0.95, high_precision_terms),
        LabelingFunction("learnt_one", 0.4, terms),
        LabelingFunction("learnt_two", 0.8, terms, least=2),
        LabelingFunction("learnt_three", 0.9, terms, least=3),
        LabelingFunction("learnt_dense", 0.9, terms, least=2, density=0.004),
    ]


def _log_likelihood_ratio(count_col: str, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against ``base_rate``."""

    def relative_entropy(observed: Column, expected: float) -> Column:
        return when(
            observed > 0, observed * log(observed / max(expected, 1e-12))
        ).otherwise(0)

    rate = col(f"toxic_{count_col}") / col(count_col)
    return col(count_col) * (
        relative_entropy(rate, base_rate) + relative_entropy(1 - rate, 1 - base_rate)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in iter_slices(batch["text"], 2**23):
            yield from _count_terms_in_slice(texts, is_toxic[: len(texts)])
            is_toxic = is_toxic[len(texts) :]


def _count_terms_in_slice(
    texts: pa.Array, is_toxic: np.ndarray
) -> Iterator[pa.RecordBatch]:
    words = tokenize_words(texts)
    encoded_words = words.flatten().dictionary_encode()
    parent_indices = words.value_parent_indices().to_numpy()
    word_doc_keys = (
        encoded_words.indices.to_numpy() * np.int64(len(texts)) + parent_indices
    )
    word_idx, doc_idx = np.divmod(distinct(word_doc_keys), len(texts))
    for stem_length in (None, *_STEM_LENGTHS):
        encoded_terms = pc.utf8_slice_codeunits(
            encoded_words.dictionary, 0, stem_length
        ).dictionary_encode()
        terms, term_idx = encoded_terms.dictionary, encoded_terms.indices.to_numpy()[
            word_idx
        ].astype(np.int64)
        dedup_term_idx, dedup_doc_idx = np.divmod(
            distinct(term_idx * len(texts) + doc_idx), len(texts)
        )
        occurrences = (
            term_idx,
            term_idx[is_toxic[doc_idx]],
            dedup_term_idx,
            dedup_term_idx[is_toxic[dedup_doc_idx]],
        )
        counts = [np.bincount(indices, minlength=len(terms)) for indices in occurrences]
        lengths = pc.utf8_length(terms).to_numpy()
        if stem_length:
            terms = pc.binary_join_element_wise(terms, "*", "")
        batch = pa.record_batch([terms, *counts], names=["term", *_COUNT_COLUMNS])
        yield batch.filter(
            lengths == stem_length
            if stem_length
            else (lengths > 0) & (lengths <= _MAX_WORD_LENGTH)
        )
