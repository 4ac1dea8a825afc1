"""Detect licence notices in documents at the paragraph level."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, min_by, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from humpyard.llm.batches import iter_slices
from humpyard.llm.licence_classifier import UNKNOWN, LicenceClassifier
from humpyard.llm.licence_templates import LICENCE_FAMILIES, LicenceFamily
from humpyard.llm.rows import sample_rows

_MAX_EXAMPLE_LENGTH = 2000
# Range of line lengths expected in hard-wrapped text.
_NARROWEST_WRAP, _WIDEST_WRAP = 40, 120
_NOTICES_TYPE = pa.list_(
    pa.struct(
        {
            "family": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "chance": pa.float64(),
            "likeness": pa.float64(),
        }
    )
)


def train_licence_classifier(
    docs_df: DataFrame,
    families: Mapping[str, LicenceFamily] = LICENCE_FAMILIES,
    sample_size: int = 1500,
) -> LicenceClassifier:
    """Train a classifier, using one line from each of ``sample_size`` documents as negatives."""
    sampled_ids_df = sample_rows(
        docs_df.select("doc_id").distinct(), sample_size, "doc_id"
    )
    lines_expr = rf"filter(split(text, '\n'), line -> length(line) BETWEEN 1 AND {_MAX_EXAMPLE_LENGTH})"
    lines_df = (
        docs_df.select("doc_id", "text")
        .join(broadcast(sampled_ids_df), "doc_id")
        .selectExpr("doc_id", f"explode({lines_expr}) AS line")
        .groupBy("doc_id")
        .agg(min_by("line", xxhash64("doc_id", "line")).alias("line"))
    )
    return LicenceClassifier(families, sorted(row.line for row in lines_df.collect()))


def scan_licences(
    docs_df: DataFrame,
    classifier: LicenceClassifier,
    separator: str | None = None,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``licences``, ``has_unknown`` and ``notices`` for each input row.

    Text is split into paragraphs on ``separator``, or by default on line breaks that are not hard
    wraps within a sentence. Each paragraph is classified and yields one notice per family it
    mentions, with offsets in code points. A family is included in ``licences`` only if the
    paragraph's similarity to one of its templates is at least ``min_similarity``; all other
    notices count as unknown.

    Null and empty texts yield no notices. Duplicate rows and null ids are preserved, and other
    columns are ignored. No shuffle is required.
    """
    is_confirmed = f"n -> n.family <> '{UNKNOWN}' AND n.likeness >= {min_similarity}D"
    notices = _detect_notices(col("text"), classifier, separator).alias("notices")
    return docs_df.select("doc_id", notices).selectExpr(
        "doc_id",
        f"array_sort(array_distinct(filter(notices, {is_confirmed}).family)) AS licences",
        f"NOT forall(notices, {is_confirmed}) AS has_unknown",
        "notices",
    )


def _unwrap_lines(texts: pa.Array) -> pa.Array:
    """Split each text into lines, rejoining those that were hard-wrapped mid-sentence."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_starts = line_lists.offsets.to_numpy()
    lengths = pc.utf8_length(lines).to_numpy()
    wrap_candidates = np.flatnonzero(
        (lengths >= _NARROWEST_WRAP) & (lengths <= _WIDEST_WRAP)
    )
    is_start = np.ones(len(lines) + 1, bool)
    is_start[wrap_candidates + 1] = pc.match_substring_regex(
        lines.take(wrap_candidates), r"[.!?]\W*$"
    )
    is_start[np.flatnonzero((lengths == 0) | (lengths > _WIDEST_WRAP))] = True
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    paragraphs = pc.binary_join(pa.ListArray.from_arrays(starts, lines), "\n")
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), paragraphs)


def _detect_notices(
    text: Column, classifier: LicenceClassifier, separator: str | None
) -> Column:
    separator_length = len(separator or "\n")

    def scan_slice(texts: pa.Array) -> list[list[tuple]]:
        texts = texts.fill_null("")
        paragraph_lists = (
            pc.split_pattern(texts, separator) if separator else _unwrap_lines(texts)
        )
        paragraphs = paragraph_lists.flatten()
        doc_idx = paragraph_lists.value_parent_indices().to_numpy()
        lengths = pc.utf8_length(paragraphs).to_numpy()
        starts = np.cumsum(lengths + separator_length) - lengths - separator_length
        starts -= starts[paragraph_lists.offsets.to_numpy()[doc_idx]]
        notices_by_doc = [[] for _ in range(len(texts))]
        for idx, family, probability, similarity in classifier.classify(paragraphs):
            span = (starts[idx], starts[idx] + lengths[idx])
            notices_by_doc[doc_idx[idx]].append(
                (family, *span, probability, similarity)
            )
        return notices_by_doc

    @arrow_udf(from_arrow_type(_NOTICES_TYPE))
    def find_notices(batch: pa.Array) -> pa.Array:
        return pa.array(
            [notices for texts in iter_slices(batch) for notices in scan_slice(texts)],
            _NOTICES_TYPE,
        )

    return find_notices(text)
