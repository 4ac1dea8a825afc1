"""Lexicon and regex labeling functions: cheap, noisy signals of whether a text is toxic.

A *term* is a lowercase word or phrase, or a word prefix followed by ``*``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from humpyard.llm.batches import tokenize_words, iter_slices


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that fires on a text that matches its RE2 ``pattern`` or has enough of its ``terms``.

    Term matching requires at least ``least`` distinct matched words and ``density`` matches per
    word of text. ``trust`` is the prior probability that a matching text is toxic; observed data
    quickly outweighs it.
    """

    name: str
    trust: float
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    least: int = 1
    density: float = 0.0

    @property
    def sign(self) -> str:
        """The feature name emitted alongside a text's matched terms when this function fires."""
        return f"#{self.name}"


def _make_lexicon_function(name: str, prior: float, terms: str) -> LabelingFunction:
    return LabelingFunction(name, prior, tuple(terms.split(", ")))


# Common English abusive language, plus courtesy as a non-toxic signal. Other languages and
# corpus-specific slang are learned from labeled documents.
LABELING_FUNCTIONS = (
    _make_lexicon_function(
        "insults", 0.9, "idiot*, moron*, imbecile*, cretin*, dumbass*, halfwit*, stupid"
    ),
    _make_lexicon_function(
        "contempt", 0.7, "loser, losers, pathetic, worthless, disgusting, despicable"
    ),
    _make_lexicon_function(
        "dehumanising", 0.7, "scum, scumbag*, vermin, subhuman*, filth, lowlife*"
    ),
    _make_lexicon_function(
        "mockery", 0.6, "buffoon*, clown, clowns, trash, garbage, laughable"
    ),
    _make_lexicon_function(
        "profanity",
        0.9,
        "fuck*, motherfuck*, shit, bullshit, asshole*, bitch*, bastard*",
    ),
    _make_lexicon_function(
        "dismissal",
        0.8,
        "shut up, go to hell, drop dead, kill yourself, nobody likes you",
    ),
    _make_lexicon_function(
        "courtesy", 0.05, "please, thanks, thank you, kind regards, sincerely"
    ),
    LabelingFunction(
        "threat", 0.9, pattern=r"(?i)\b(i|we)('ll| will) (kill|hurt|beat|destroy) you\b"
    ),
    LabelingFunction(
        "attack",
        0.8,
        pattern=r"(?i)\byou('re| are) (so |such )?(an? )?(dumb|ugly|fool|joke)\b",
    ),
    LabelingFunction(
        "masking", 0.8, pattern=r"(?i)\b(f[*#@]{1,2}c?k|sh[*!1]t|b[*!1]tch|[i1]d1[o0]t)"
    ),
    LabelingFunction("shouting", 0.2, pattern=r"\b[A-Z]{3,} [A-Z]{3,} ?!{2,}"),
)


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to lowercase words separated by single spaces."""
    return pc.binary_join(tokenize_words(texts), " ").to_pylist()


def signs(
    text: Column,
    labeling_functions: Sequence[LabelingFunction],
    terms: Iterable[str] = (),
    weigh: Callable[[list[list[str]]], np.ndarray] | None = None,
) -> Column:
    """Return each text's sorted features: fired ``labeling_functions`` and matched ``terms``.

    If given, ``weigh`` converts the feature lists to scores in the same UDF, which avoids a second
    Python worker per task.
    """
    labeling_functions, terms = tuple(labeling_functions), frozenset(terms)
    return_type = pa.float64() if weigh else pa.list_(pa.string())

    @arrow_udf(from_arrow_type(return_type))
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _TermMatcher(labeling_functions, terms)
        for batch in batches:
            features = [
                sorted(matches)
                for texts in iter_slices(batch)
                for matches in matcher.signs(texts)
            ]
            yield pa.array(weigh(features) if weigh else features, return_type)

    return extract_features(text)


class _TermMatcher:
    """Matches the terms of all labeling functions in a single Aho-Corasick pass over a text."""

    def __init__(
        self, labeling_functions: Sequence[LabelingFunction], terms: frozenset[str]
    ):
        self._voters = labeling_functions
        self._terms = terms
        lf_indices_by_term = {term: [] for term in terms}
        for lf_index, lf in enumerate(labeling_functions):
            for term in lf.terms:
                lf_indices_by_term.setdefault(term, []).append(lf_index)
        self._finder = ahocorasick.Automaton()
        for term, lf_indices in lf_indices_by_term.items():
            pattern = f" {term[:-1]}" if term.endswith("*") else f" {term} "
            self._finder.add_word(pattern, (term, len(pattern), lf_indices))
        self._finder.make_automaton()

    def signs(self, texts: pa.Array) -> list[set[str]]:
        features = [self._by_terms(f" {text} ") for text in normalize_texts(texts)]
        for lf in self._voters:
            if lf.pattern:
                matches = pc.match_substring_regex(texts, lf.pattern).fill_null(False)
                for row_index in np.flatnonzero(matches):
                    features[row_index].add(lf.sign)
        return features

    def _by_terms(self, text: str) -> set[str]:
        features, matches_by_lf = set(), defaultdict(dict)
        for end, (term, length, lf_indices) in (
            self._finder.iter(text) if self._finder else ()
        ):
            features.add(term)
            for lf_index in lf_indices:
                matches_by_lf[lf_index][end - length] = text[
                    end - length + 2 : text.index(" ", end)
                ]
        features &= self._terms
        for lf_index, matches in matches_by_lf.items():
            lf = self._voters[lf_index]
            meets_density = len(matches) >= lf.density * (text.count(" ") - 1)
            if meets_density and len(set(matches.values())) >= lf.least:
                features.add(lf.sign)
        return features
