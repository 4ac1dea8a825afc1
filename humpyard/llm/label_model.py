"""Generative label model that estimates the accuracy of noisy, overlapping labelling functions.

Based on Ratner et al., "Data Programming" (2016). Votes are generated by a latent label. Labelling
functions (LFs) are not assumed to be independent: each is also conditioned on its *partner*, the
more frequent LF it is most correlated with, and on whether any more frequent LF fired. As a result,
two LFs that fire together count roughly once, and an LF is not penalized for covering documents
that no other LF covers.
"""

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 30
# Cap the total weight of unlabelled documents at this fraction of the labelled weight, so the
# latent label stays aligned with the observed labels regardless of corpus size.
_UNLABELLED_SHARE = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``rates[label, lf, context]`` is the probability that an LF fires. ``accuracies`` is the
    probability of label 1 given that an LF fires, and ``correlations`` holds the pairwise LF
    correlations that the label does not explain.
    """

    prior: float
    order: np.ndarray
    partners: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        contexts = _compute_contexts(votes, self.order, self.partners)
        rates = self.rates[:, np.arange(votes.shape[1]), contexts]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        log_odds = (
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )
        return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, trust: np.ndarray
) -> LabelModel:
    """Fit by expectation maximization on distinct rows of binary ``votes`` and their ``counts``.

    ``labels`` holds 0, 1 or NaN for unlabelled rows; all rows may be unlabelled. ``trust`` is the
    prior accuracy of each LF and has the weight of one document.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if len(set(labels[is_labelled])) == 2 and not is_labelled.all():
        weights[~is_labelled] *= min(
            1,
            _UNLABELLED_SHARE * counts[is_labelled].sum() / counts[~is_labelled].sum(),
        )
    order = np.argsort(-(counts @ votes) * trust, kind="stable")
    posterior = (votes * trust).max(axis=1, initial=0)
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        model = _maximization_step(
            votes, np.stack([1 - posterior, posterior]) * weights, order, trust
        )
        posterior = model.posterior(votes)
    return model


def _maximization_step(
    votes: np.ndarray, soft_counts: np.ndarray, order: np.ndarray, trust: np.ndarray
) -> LabelModel:
    """Estimate the most likely model given each row's ``soft_counts`` for label 0 and label 1."""
    class_totals = soft_counts.sum(axis=1) + 2
    vote_counts = soft_counts @ votes + np.stack([1 - trust, trust])
    base_rates = vote_counts / class_totals[:, None]
    scatter = sum(
        ((votes - mean).T * weights) @ (votes - mean)
        for mean, weights in zip(base_rates, soft_counts)
    )
    scales = np.sqrt(np.diag(scatter) + 1)
    correlations = scatter / np.outer(scales, scales)

    partners = np.full(len(order), order[0])
    for rank, lf_index in enumerate(order[1:], 1):
        partners[lf_index] = order[
            np.abs(correlations[lf_index, order[:rank]]).argmax()
        ]
    contexts = _compute_contexts(votes, order, partners)
    rates = [
        (soft_counts @ (votes * (contexts == context)) + base_rates)
        / (soft_counts @ (contexts == context) + 1)
        for context in range(3)
    ]
    return LabelModel(
        prior=class_totals[1] / class_totals.sum(),
        order=order,
        partners=partners,
        rates=np.stack(rates, axis=2).clip(1e-12, 1 - 1e-12),
        accuracies=vote_counts[1] / vote_counts.sum(axis=0),
        correlations=correlations,
    )


def _compute_contexts(
    votes: np.ndarray, order: np.ndarray, partners: np.ndarray
) -> np.ndarray:
    """Return each vote's context: 0 if no earlier LF fired, 2 if the LF's partner fired, else 1."""
    preceding_votes = np.empty_like(votes)
    preceding_votes[:, order] = votes[:, order].cumsum(axis=1) - votes[:, order]
    return (preceding_votes > 0) * (1 + votes[:, partners])
