"""Tests for the label model and the toxicity classifier. The toxic text is synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from humpyard.llm import queries
from humpyard.llm.label_model import fit_label_model
from humpyard.llm.toxicity import drop_toxic, fit_toxicity
from humpyard.llm.voters import LABELING_FUNCTIONS, LabelingFunction, signs
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import documents, edge_case_rows, generate_text

SLANG = [
    f"zorg{suffix}" for suffix in ("ul", "ix", "at", "ens", "ot", "um", "yr", "ash")
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(50_000) < 0.2
    vote_rates = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.3], [0.01, 0.02, 0.01, 0.3]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[:, [0, 1, 2, 3, 3]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    missing_labels = np.full(len(counts), np.nan)
    prior_accuracies = np.array([0.9, 0.9, 0.9, 0.1, 0.1])
    model = fit_label_model(patterns, counts, missing_labels, prior_accuracies)
    assert model.accuracies == pytest.approx(
        [is_toxic[lf_votes > 0].mean() for lf_votes in votes.T], abs=0.1
    )
    assert model.correlations[3, 4] > 0.95 and model.partners[4] == 3
    assert np.mean((model.posterior(votes) > 0.5) == is_toxic) > 0.95


def test_labels_override_incorrect_priors():
    votes = np.array([[1, 0], [0, 1], [0, 0]] * 2)
    counts = np.array([30, 30, 300, 9e5, 9e5, 9e6])
    gold_labels = np.array([1, 0, 0, np.nan, np.nan, np.nan])
    model = fit_label_model(votes, counts, gold_labels, trust=np.array([0.2, 0.9]))
    assert list(model.posterior(votes[:3]) > 0.5) == [True, False, False]


def test_labeling_functions_match_whole_words_stems_phrases_and_patterns(spark):
    labeling_functions = [
        *LABELING_FUNCTIONS,
        LabelingFunction("two", 0.9, ("zorg*",), least=2),
    ]
    cases = {
        "«IDIOTIC», shut\nup!": ["#dismissal", "#insults"],
        "oxymoron closer zorgul zorgul": [],
        "zorgul-zorgix": ["#two"],
        "I will hurt you": ["#threat"],
    }
    docs = documents(spark, enumerate(cases)).withColumn(
        "found", signs(col("text"), labeling_functions)
    )
    assert dict(values(docs, "text", "found")) == cases


def test_learns_unknown_slang_from_labels_and_detects_it_at_end_of_long_text(spark):
    def make_text(n):
        return " ".join(
            [generate_text(n, 60), *Random(n).sample(SLANG, 3 * (n % 8 == 0))]
        )

    docs = documents(
        spark, [*((n, make_text(n)) for n in range(600)), *edge_case_rows()]
    )
    label_rows = [(n, int(n % 8 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    model = fit_toxicity(docs, labels(spark, label_rows))
    clean_df = docs.where("contains(text, 'zorg') IS NOT TRUE")
    assert_same_rows(drop_toxic(docs, model), clean_df)
    trailing_slang_df = documents(
        spark, [(1, f"{generate_text(1, 60_000)} {' '.join(SLANG)}")]
    )
    assert drop_toxic(trailing_slang_df, model).isEmpty()


def test_falls_back_to_labeling_functions_without_labels(spark):
    rows = [
        (n, generate_text(n, 30) + " you stupid loser" * (n < 10)) for n in range(100)
    ]
    docs = documents(spark, rows)
    model = fit_toxicity(docs, labels(spark, []))
    assert values(drop_toxic(docs, model), "doc_id") == list(range(10, 100))


def test_model_fitted_on_empty_corpus_drops_no_rows(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, [(1, 1)]))
    assert drop_toxic(documents(spark, []), model).isEmpty()
    assert drop_toxic(documents(spark, edge_case_rows()), model).count() == len(
        edge_case_rows()
    )


def test_held_out_predictions_meet_quality_thresholds(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == queries.read_table(spark, data_dir, "documents").count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    ground_truth = (
        queries.read_table(spark, data_dir, "labels").toPandas().dropna(subset="toxic")
    )
    test_set = scores[scores.held_out].merge(ground_truth)
    assert (test_set.predicted == test_set.toxic).mean() >= 0.95
    assert test_set[test_set.toxic == 1].predicted.mean() > 0.5
    assert test_set[test_set.toxic == 0].predicted.mean() <= 0.02
