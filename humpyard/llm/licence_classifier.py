"""A calibrated logistic regression classifier that predicts the licence family of a paragraph.

It is trained on synthetic notices generated from the templates, both standalone and embedded in
ordinary text. In addition to the licence families, it predicts ``NONE`` for ordinary text and
``UNKNOWN`` for a notice that refers to an unrecognised licence.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from humpyard.llm.batches import distinct, tokenize_words
from humpyard.llm.licence_templates import (
    NOTICE_TEMPLATES,
    VERSION_SUFFIXES,
    LicenceFamily,
)

NONE, UNKNOWN = "none", "unknown"

_EXAMPLES_PER_CLASS = 200
_TRAINING_ITERATIONS = 150
_TEMPERATURES = np.geomspace(0.5, 4, 22)
# Fraction of correct held-out predictions that the confidence threshold may relabel ``UNKNOWN``.
_UNCERTAIN_SHARE = 0.005
_SECONDARY_MATCH_SIMILARITY = 0.9
_REWORDED_SIMILARITY = 0.7


class NgramVectorizer:
    """Extract sparse binary features for the unigrams and bigrams in the given phrases."""

    def __init__(self, phrases: Sequence[str]):
        words = _words(pa.array(phrases))
        self._vocabulary = words.flatten().unique()
        vocab_size = len(self._vocabulary)
        self._pairs = np.full((vocab_size + 1, vocab_size + 1), -1, np.int32)
        rows, word_ids = self._coded(words)
        bigrams = distinct(
            (word_ids[:-1] * (vocab_size + 1) + word_ids[1:])[rows[:-1] == rows[1:]]
        )
        self._pairs.flat[bigrams] = vocab_size + np.arange(len(bigrams))
        self.first_pair = vocab_size
        self.size = vocab_size + len(bigrams)

    def of(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the non-zero features, sorted by row."""
        rows, word_ids = self._coded(_words(paragraphs))
        bigram_ids = np.where(
            rows[:-1] == rows[1:], self._pairs[word_ids[:-1], word_ids[1:]], -1
        )
        rows = np.concatenate([rows, rows[1:]])
        features = np.concatenate([word_ids, bigram_ids])
        in_vocab = features >= 0
        return np.divmod(
            distinct(rows[in_vocab] * self.size + features[in_vocab]), self.size
        )

    def dense(self, paragraphs: Sequence[str]) -> np.ndarray:
        matrix = np.zeros((len(paragraphs), self.size), np.float32)
        matrix[self.of(pa.array(paragraphs, pa.string()))] = 1
        return matrix

    def _coded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_ids = (
            pc.index_in(words.flatten(), self._vocabulary).fill_null(-1).to_numpy()
        )
        return words.value_parent_indices().to_numpy(), word_ids


class LicenceClassifier:
    """Licence classifier trained on construction, with ``sample_texts`` from the corpus to scan."""

    def __init__(
        self,
        families: Mapping[str, LicenceFamily],
        sample_texts: Sequence[str],
        seed: int = 0,
    ):
        self.classes = [NONE, UNKNOWN, *families]
        templates = {
            name: [*family.names, *family.passages] for name, family in families.items()
        }
        boilerplate = [
            part
            for template in NOTICE_TEMPLATES
            for part in template.split("{}")
            if part
        ]
        self._grams = NgramVectorizer(
            [
                *sum(templates.values(), []),
                *boilerplate,
                *filter(None, VERSION_SUFFIXES),
            ]
        )
        self._templates = {
            name: self._grams.dense(phrases) for name, phrases in templates.items()
        }
        self._frames = np.array(
            [self._grams.dense(t.split("{}")).any(axis=0) for t in NOTICE_TEMPLATES]
        )
        is_boilerplate = self._frames.any(axis=0)
        self._wording = {
            name: matrix.any(axis=0) & ~is_boilerplate
            for name, matrix in self._templates.items()
        }
        self._names = _compile_name_patterns(families)
        sample_texts = [text for text in sample_texts if not self._may_be_notice(text)]
        texts, class_names = zip(
            *_generate_training_examples(families, sample_texts, Random(seed))
        )
        features = self._grams.dense(texts)
        labels = np.array([*map(self.classes.index, class_names)])
        held_out = np.arange(len(labels)) % 5 == 0
        self._weights, self._bias = _fit_logistic_regression(
            features[~held_out], labels[~held_out]
        )
        self._least_chance = self._calibrate(features[held_out], labels[held_out])

    def classify(self, paragraphs: pa.Array) -> list[tuple[int, str, float, float]]:
        """Return (paragraph index, class, probability, template similarity) for each notice."""
        rows, features = self._grams.of(paragraphs)
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        probs = _softmax(np.add.reduceat(self._weights[features], starts) + self._bias)
        ranges = list(pairwise([*starts, len(rows)]))
        candidates = np.flatnonzero(probs[:, 0] < 0.5)
        return [
            (row, *self._judge(notice))
            for idx, row in zip(candidates, rows[starts[candidates]].tolist())
            for notice in self._separate(
                features[slice(*ranges[idx])], paragraphs[row].as_py()
            )
        ]

    def _chances(self, features: np.ndarray) -> dict[str, float]:
        logits = self._weights[features].sum(axis=0, keepdims=True) + self._bias
        return dict(zip(self.classes, _softmax(logits)[0].tolist()))

    def _likeliest_family(self, features: np.ndarray) -> str:
        return max(self._templates, key=self._chances(features).get)

    def _separate(self, features: np.ndarray, text: str) -> list[np.ndarray]:
        """Split a paragraph's features by licence so licences don't lower each other's probability."""
        matches = self._quoted_families(features, text)
        while next_match := self._reworded_family(features, matches):
            matches.append(next_match)
        top_family = self._likeliest_family(features)
        if self._has_own_pair(top_family, matches, features):
            matches.append(top_family)
        return (
            [self._alone(name, features) for name in matches]
            if len(matches) > 1
            else [features]
        )

    def _quoted_families(self, features: np.ndarray, text: str) -> list[str]:
        """Return families with a template match that is not subsumed by another family's wording."""
        candidates = [
            n
            for n in self._templates
            if self._likeness(n, features) >= _SECONDARY_MATCH_SIMILARITY
        ]
        matches = sorted(candidates, key=self._chances(features).get, reverse=True)
        for name in matches[::-1]:
            has_unique_bigram = self._has_own_pair(
                name, set(matches) - {name}, features
            )
            if not has_unique_bigram and not any(
                pattern.search(text) for pattern in self._names[name]
            ):
                matches.remove(name)
        return matches

    def _reworded_family(
        self, features: np.ndarray, matches: Collection[str]
    ) -> str | None:
        """Return another family, if any, identified by wording that ``matches`` do not cover."""
        for name in sorted(
            self._templates, key=self._chances(features).get, reverse=True
        ):
            is_similar = self._likeness(name, features) >= _REWORDED_SIMILARITY
            if is_similar and self._has_own_pair(name, matches, features):
                predicted, _, _ = self._judge(self._alone(name, features))
                if predicted == name:
                    return name
        return None

    def _has_own_pair(
        self, family: str, other_families: Collection[str], features: np.ndarray
    ) -> bool:
        is_unique = self._closest(family, features) & self._wording[family][features]
        for other in other_families:
            is_unique &= ~self._wording[other][features]
        return bool(is_unique[features >= self._grams.first_pair].any())

    def _alone(self, family: str, features: np.ndarray) -> np.ndarray:
        """Filter ``features`` to those of the family and its best-scoring notice template."""
        masks = self._closest(family, features) | self._frames[:, features]
        return max(
            (features[mask] for mask in masks),
            key=lambda subset: self._chances(subset)[family],
        )

    def _closest(self, family: str, features: np.ndarray) -> np.ndarray:
        """Return a mask of the features that occur in the family's most similar templates."""
        similarities = self._shares(family, features)
        return self._templates[family][similarities == similarities.max()].any(axis=0)[
            features
        ]

    def _judge(self, features: np.ndarray) -> tuple[str, float, float]:
        probs = self._chances(features)
        name = self._likeliest_family(features)
        if probs[name] < max(self._least_chance, probs[UNKNOWN]):
            name = UNKNOWN
        return name, probs[name], self._likeness(name, features)

    def _likeness(self, family: str, features: np.ndarray) -> float:
        """Return the highest fraction of bigrams matched in any one of the family's templates."""
        return (
            float(self._shares(family, features).max())
            if family in self._templates
            else 0.0
        )

    def _shares(self, family: str, features: np.ndarray) -> np.ndarray:
        bigrams = features[features >= self._grams.first_pair] - self._grams.first_pair
        templates = self._templates[family][:, self._grams.first_pair :]
        return templates[:, bigrams].sum(axis=1) / templates.sum(axis=1)

    def _may_be_notice(self, text: str) -> bool:
        _, features = self._grams.of(pa.array([text]))
        is_similar = any(
            self._likeness(family, features) >= 0.5 for family in self._templates
        )
        return is_similar or "licen" in text.lower()

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Apply temperature scaling on held-out examples and return the confidence threshold."""
        logits = features @ self._weights + self._bias
        rows = np.arange(len(labels))
        log_likelihoods = [
            np.log(_softmax(logits / t)[rows, labels] + 1e-12).sum()
            for t in _TEMPERATURES
        ]
        temperature = float(_TEMPERATURES[np.argmax(log_likelihoods)])
        self._weights /= temperature
        self._bias /= temperature
        is_correct = (logits.argmax(axis=1) == labels) & (
            labels > self.classes.index(UNKNOWN)
        )
        return float(
            np.quantile(
                _softmax(logits / temperature)[is_correct].max(axis=1), _UNCERTAIN_SHARE
            )
        )


def _words(texts: pa.Array) -> pa.Array:
    return tokenize_words(pc.replace_substring_regex(texts, "(?i)licence", "license"))


def _compile_name_patterns(
    families: Mapping[str, LicenceFamily],
) -> dict[str, list[re.Pattern]]:
    """Compile a regex per licence name, excluding prefix matches such as CC BY in CC BY-SA."""
    names_by_family = {
        n: _words(pa.array(f.names, pa.string())).to_pylist()
        for n, f in families.items()
    }
    all_names = sum(names_by_family.values(), [])

    def compile_pattern(words: list[str]) -> re.Pattern:
        longer_names = [
            name for name in all_names if name[: len(words)] == words != name
        ]
        # Check only two letters to cover variant spellings such as "Share Alike" and "NoDerivs".
        lookaheads = "".join(rf"(?!\W+{name[len(words)][:2]})" for name in longer_names)
        return re.compile(
            r"\b" + r"\W+".join(words) + r"\b" + lookaheads, re.IGNORECASE
        )

    return {
        family: [*map(compile_pattern, names)]
        for family, names in names_by_family.items()
    }


def _generate_training_examples(
    families: Mapping[str, LicenceFamily], sample_texts: Sequence[str], rng: Random
) -> list[tuple[str, str]]:
    vocabulary = " ".join(sample_texts).split() or ["lorem", "ipsum"]
    name_words = " ".join(
        name for family in families.values() for name in family.names
    ).split()
    legal_text = " ".join(
        [
            *NOTICE_TEMPLATES,
            *(text for family in families.values() for text in family.passages),
        ]
    )
    neutral_words = [
        word for word in legal_text.split() if word.isalpha() and word.islower()
    ]

    def generate_noise(words: list[str], count: int) -> str:
        return " ".join(
            f"{w} {rng.choice(vocabulary)}" for w in rng.choices(words, k=count)
        )

    def format_notice(name: str) -> str:
        return rng.choice(NOTICE_TEMPLATES).format(name + rng.choice(VERSION_SUFFIXES))

    def generate_notice(family: LicenceFamily) -> str:
        template = rng.choice(family.names + family.passages)
        return format_notice(template) if template in family.names else template

    def add_context(text: str) -> str:
        prefixes = [
            "",
            generate_noise(neutral_words, 3),
            generate_noise(neutral_words, 10),
            rng.choice(sample_texts or [""]),
        ]
        return f"{rng.choice(prefixes)} {text}"

    examples = [(text, NONE) for text in sample_texts]
    # Headings contain only the licence name, which the random templates rarely produce.
    for name, family in families.items():
        examples += [
            (title + version, name)
            for title in family.names
            for version in VERSION_SUFFIXES
        ]
    for _ in range(_EXAMPLES_PER_CLASS):
        examples += [
            (add_context(generate_notice(family)), name)
            for name, family in families.items()
        ]
        suffix = rng.choice(["License", "Public License", "Software License"])
        examples.append(
            (add_context(format_notice(f"{rng.choice(vocabulary)} {suffix}")), UNKNOWN)
        )
        # Hard negatives: legal terms in random order are not a notice.
        examples += [
            (add_context(generate_noise(name_words + neutral_words, n)), NONE)
            for n in (1, 2, 3, 5)
        ]
    rng.shuffle(examples)
    return examples


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit multinomial logistic regression with a small L2 penalty using full-batch AdaGrad."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    targets = np.eye(labels.max() + 1, dtype=np.float32)[labels]
    weights = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    squared_gradient_sum = np.ones_like(weights)
    for _ in range(_TRAINING_ITERATIONS):
        gradient = features.T @ (_softmax(features @ weights) - targets) + 0.3 * weights
        squared_gradient_sum += gradient**2
        weights -= gradient / np.sqrt(squared_gradient_sum)
    return weights[:-1], weights[-1]
