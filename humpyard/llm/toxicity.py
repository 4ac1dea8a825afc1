"""Score toxicity with a linear classifier, weakly supervised by noisy labeling functions.

1. Lexicons learned from labeled documents, if any, are added to the given labeling functions.
2. Every labeling function votes on every document. A label model learns their accuracies and
   correlations from the counts of each vote pattern, and converts votes into a posterior label.
3. A logistic regression over words, stems and votes is trained on those posterior labels, so it
   also learns abusive terms that co-occur with the labeling functions' terms but are in no lexicon.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, count_if

from humpyard.llm.label_model import LabelModel, fit_label_model
from humpyard.llm.lexicons import learn_labeling_functions, select_toxic_terms
from humpyard.llm.rows import sample_rows
from humpyard.llm.simhash import shingle_hashes
from humpyard.llm.voters import LABELING_FUNCTIONS, LabelingFunction, signs
from humpyard.scratch import Scratch

TOXICITY_THRESHOLD = 0.5

# Vote pattern counts are collected to the driver, so the number of patterns must stay bounded.
_MAX_LABELING_FUNCTIONS = 15
_SHINGLE_WORDS = 5
_TRAINING_PARTITIONS = 4
_REGULARIZATION_IN_DOCUMENTS = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. A null text is scored as empty."""
        weights, intercept = self.weights, self.intercept

        def predict_proba(feature_lists: list[list[str]]) -> np.ndarray:
            weight_sums = [
                sum(weights.get(feature, 0.0) for feature in features)
                for features in feature_lists
            ]
            return 0.5 + 0.5 * np.tanh((np.array(weight_sums, float) + intercept) / 2)

        return signs(
            text,
            self.voters,
            (term for term in weights if term[0] != "#"),
            predict_proba,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    sample_size: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on ``docs`` and ``labels``, which gives a 0/1 ``toxic`` for some ``doc_id``s.

    Votes are counted over all documents. The lexicons are learned from at most ``sample_size``
    labeled documents, and the classifier from as many with posterior labels. Its features are the
    labeling functions, their terms and at most ``max_terms`` other terms. Near-duplicates are
    removed from both samples.

    Null labels and labels without a matching document are ignored, and an id with conflicting
    labels is treated as toxic. Documents with a null id only contribute to the vote counts. Without
    labels, only the given labeling functions are used; without documents, nothing is classified as
    toxic. Scores depend only on the ``text`` column.
    """
    if len(labeling_functions) > _MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"give at most {_MAX_LABELING_FUNCTIONS} voters; merge similar ones"
        )
    docs = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        labels = (
            labels.filter("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max("toxic").cast("double").alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        labels = scratch.keep(sample_rows(scratch.keep(labels), sample_size, "doc_id"))
        labeled_df = scratch.keep(_fetch_deduplicated_texts(docs, labels))
        labeling_functions = (
            *labeling_functions,
            *learn_labeling_functions(labeled_df, max_terms),
        )
        label_model = _train_label_model(docs, labels, labeling_functions)

        sampled_ids_df = scratch.keep(
            sample_rows(docs.select("doc_id").distinct(), sample_size, "doc_id")
        )
        posterior = _posterior(col("text"), labeling_functions, label_model)
        sample_df = scratch.keep(
            _fetch_deduplicated_texts(docs, sampled_ids_df).withColumn(
                "toxic", posterior
            )
        )
        terms = {*select_toxic_terms(sample_df, max_terms)}.union(
            *(lf.terms for lf in labeling_functions)
        )
        examples_df = sample_df.select(
            "toxic", signs(col("text"), labeling_functions, terms).alias("signs")
        )
        features = sorted(terms | {lf.sign for lf in labeling_functions})
        return ToxicityModel(
            labeling_functions,
            label_model,
            *_fit_logistic_regression(scratch.keep(examples_df), features),
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep rows scoring below ``threshold``, with all columns and duplicates. Does not shuffle."""
    return docs.filter(model.score(col("text")) < threshold)


def _fetch_deduplicated_texts(docs: DataFrame, sampled_ids_df: DataFrame) -> DataFrame:
    """Join texts to a bounded sample of ids and deduplicate them by MinHash."""

    @arrow_udf("long")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array((_minhash(text.as_py() or b"") for text in texts), pa.int64())

    return (
        docs.join(broadcast(sampled_ids_df), "doc_id")
        .withColumn("minhash", minhash_udf(col("text").cast("binary")))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY minhash ORDER BY doc_id, text) AS copy",
        )
        .filter("copy = 1")
        .drop("minhash", "copy")
    )


def _minhash(text: bytes) -> int:
    return int(
        shingle_hashes(text, _SHINGLE_WORDS).view(np.int64).min(initial=2**63 - 1)
    )


def _build_vote_matrix(
    feature_lists: list[list[str]], labeling_functions: Sequence[LabelingFunction]
) -> np.ndarray:
    votes = [
        [lf.sign in features for lf in labeling_functions] for features in feature_lists
    ]
    return np.array(votes, int).reshape(len(feature_lists), len(labeling_functions))


def _train_label_model(
    docs: DataFrame, labels: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> LabelModel:
    vote_counts = (
        docs.select("doc_id", signs(col("text"), labeling_functions).alias("votes"))
        .join(broadcast(labels), "doc_id", "left")
        .groupBy("votes", "toxic")
        .agg(count("*").alias("documents"))
        .collect()
    )
    vote_counts.sort(key=str)
    return fit_label_model(
        votes=_build_vote_matrix(
            [row.votes for row in vote_counts], labeling_functions
        ),
        counts=np.array([row.documents for row in vote_counts]),
        labels=np.array([row.toxic for row in vote_counts], float),
        trust=np.array([lf.trust for lf in labeling_functions]),
    )


def _posterior(
    text: Column, labeling_functions: Sequence[LabelingFunction], model: LabelModel
) -> Column:
    return signs(
        text,
        labeling_functions,
        weigh=lambda feature_lists: model.posterior(
            _build_vote_matrix(feature_lists, labeling_functions)
        ),
    )


def _fit_logistic_regression(
    examples_df: DataFrame, features: list[str]
) -> tuple[dict[str, float], float]:
    """Fit sparse weights and an intercept, expanding each soft label into two weighted rows."""
    num_examples, num_toxic = examples_df.select(
        count("*"), count_if(col("toxic") >= TOXICITY_THRESHOLD)
    ).first()
    if not num_toxic:
        return {}, -float(np.log(num_examples + 2))
    weighted_df = (
        examples_df.selectExpr(
            "signs", "stack(2, 1D, toxic, 0D, 1 - toxic) AS (label, weight)"
        )
        .groupBy("signs", "label")
        .agg(F.sum("weight").alias("weight"))
        .coalesce(_TRAINING_PARTITIONS)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        features, "signs", "features", binary=True
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION_IN_DOCUMENTS / num_examples,
        elasticNetParam=0.8,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(vectorizer.transform(weighted_df))
    weights = zip(features, model.coefficients.toArray().tolist())
    return {feature: weight for feature, weight in weights if weight}, model.intercept
