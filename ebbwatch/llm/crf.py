"""A linear-chain conditional random field (CRF) that tags each token as toxic or non-toxic.

A binary CRF can be parameterized by one emission score per token, applied when it is toxic, and one
transition score (``coupling``), applied to each adjacent pair of toxic tokens. Sequences are
batched into a single chain whose coupling is zero across sequence boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbwatch.llm.arrays import sizes_to_offsets
from ebbwatch.llm.optimize import minimize

PREFIX_LENGTHS = range(3, 13)
_MAX_SCORE = 30.0
_PRIOR_BIAS = -6.0


@dataclass(frozen=True)
class TokenSequences:
    """Encoded sequences: token ``i`` is ``vocabulary[ids[i]]``; ``bounds`` are sequence offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, tokens: pa.ListArray) -> TokenSequences:
        """Dictionary-encode an array containing one token list per sequence."""
        encoded = tokens.flatten().dictionary_encode()
        bounds = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    def adjacent(self) -> np.ndarray:
        """Return a mask over consecutive token pairs, true where both are in the same sequence."""
        same_sequence = np.ones(len(self.ids) + 1, bool)
        same_sequence[self.bounds] = False
        return same_sequence[1:-1]


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return P(toxic) per token, P(both toxic) per adjacent pair and the log partition function."""
    emissions = np.exp(scores)
    transitions = np.exp(couplings)
    ones = np.ones(len(emissions))
    forward = _solve_odds_recurrence(
        emissions * np.append(1.0, transitions), emissions, ones
    )
    backward = _solve_odds_recurrence(
        (emissions * np.append(transitions, 1.0))[::-1], emissions[::-1], ones
    )[::-1]
    odds = forward * backward / emissions
    pair_weights = forward[:-1] * transitions * backward[1:]
    pair_probs = pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights)
    return odds / (1 + odds), pair_probs, float(np.log1p(forward).sum())


def _solve_odds_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1)`` starting from ``x[-1] = 0``.

    Two consecutive steps compose into one of the same form, so recursively halving the chain gives
    exact values in a logarithmic number of array operations for any text length.
    """
    if len(a) <= 1:
        return b
    n_paired = len(a) // 2 * 2
    (a0, a1), (b0, b1), (c0, c1) = ((x[0:n_paired:2], x[1::2]) for x in (a, b, c))
    scale = c1 * b0 + 1
    odds = np.empty(len(a))
    odds[1::2] = _solve_odds_recurrence(
        (a1 * a0 + b1 * c0) / scale, (a1 * b0 + b1) / scale, (c1 * a0 + c0) / scale
    )
    prev_odds = odds[1:-1:2]
    odds[0], odds[2::2] = b[0], (a[2::2] * prev_odds + b[2::2]) / (
        c[2::2] * prev_odds + 1
    )
    return odds


def _extract_feature_values(words: pa.Array) -> list[pa.Array]:
    """Return one array per feature template, containing its value for each word.

    The first two templates score the next and the previous token, respectively. The rest (the
    word, its suffix and its prefixes) score the current token.
    """
    words = words.cast(pa.string())
    prefixes = [pc.utf8_slice_codeunits(words, 0, length) for length in PREFIX_LENGTHS]
    return [words, words, words, pc.utf8_slice_codeunits(words, -3), *prefixes]


class _DesignMatrix:
    """Maps each token's features to weight indices. Unknown values use a trailing zero weight."""

    def __init__(self, features: list[pa.Array], sequences: TokenSequences) -> None:
        offsets = sizes_to_offsets([len(vocab) for vocab in features])
        self.n_weights = int(offsets[-1])
        self.ids = sequences.ids
        self.adjacent = sequences.adjacent()
        self.numbers = [
            pc.fill_null(
                pc.add(pc.index_in(values, vocab), offset), self.n_weights
            ).to_numpy()
            for values, vocab, offset in zip(
                _extract_feature_values(sequences.vocabulary), features, offsets
            )
        ]

    def scores(self, bias: float, weights: np.ndarray) -> np.ndarray:
        weights = np.append(weights, 0.0)
        next_weights, prev_weights, *current_weights = (
            weights[indices] for indices in self.numbers
        )
        scores = (bias + sum(current_weights))[self.ids]
        scores[1:] += next_weights[self.ids[:-1]] * self.adjacent
        scores[:-1] += prev_weights[self.ids[1:]] * self.adjacent
        return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        vocab_size = len(self.numbers[0])
        next_errors = np.bincount(self.ids[:-1], errors[1:] * self.adjacent, vocab_size)
        prev_errors = np.bincount(self.ids[1:], errors[:-1] * self.adjacent, vocab_size)
        current_errors = [np.bincount(self.ids, errors, vocab_size)] * (
            len(self.numbers) - 2
        )
        indices_and_errors = zip(
            self.numbers, [next_errors, prev_errors, *current_errors]
        )
        return sum(
            np.bincount(*pair, self.n_weights + 1) for pair in indices_and_errors
        )[:-1]


@dataclass(frozen=True)
class CrfTagger:
    """A fitted CRF, with one vocabulary per feature template and the corresponding weights."""

    features: list[pa.Array]
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls, sequences: TokenSequences, tags: np.ndarray, penalty: float = 0.3
    ) -> CrfTagger:
        """Maximise the conditional likelihood of the binary ``tags`` with an L2 ``penalty``.

        Only features that occur on at least two toxic tokens get a weight. If there are no toxic
        tokens, the tagger predicts a low toxicity probability for every token.
        """
        features = _build_feature_vocabularies(sequences, tags.astype(bool))
        design, tags = _DesignMatrix(features, sequences), tags.astype(float)
        n_toxic_pairs = float((tags[1:] * tags[:-1]) @ design.adjacent)
        prior = np.concatenate([[_PRIOR_BIAS, 0.0], np.zeros(design.n_weights)])

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = design.scores(params[0], params[2:])
            coupling = np.clip(params[1], -_MAX_SCORE, _MAX_SCORE)
            token_probs, pair_probs, log_partition = forward_backward(
                scores, coupling * design.adjacent
            )
            errors = token_probs - tags
            prior_diff = params - prior
            loss = log_partition - scores @ tags - coupling * n_toxic_pairs
            bias_coupling_grads = [
                errors.sum(),
                pair_probs @ design.adjacent - n_toxic_pairs,
            ]
            gradient = np.concatenate([bias_coupling_grads, design.gradient(errors)])
            return (
                loss + penalty / 2 * (prior_diff @ prior_diff),
                gradient + penalty * prior_diff,
            )

        fitted_params = minimize(compute_loss_and_gradient, prior, tolerance=1e-4)
        return cls(
            features,
            fitted_params[2:],
            float(fitted_params[0]),
            float(fitted_params[1]),
        )

    def marginals(self, sequences: TokenSequences) -> np.ndarray:
        """Return the marginal probability that each token is toxic, given its full sequence."""
        design = _DesignMatrix(self.features, sequences)
        scores = design.scores(self.bias, self.weights)
        return forward_backward(scores, self.coupling * design.adjacent)[0]


def _build_feature_vocabularies(
    sequences: TokenSequences, is_toxic: np.ndarray
) -> list[pa.Array]:
    ids = sequences.ids
    adjacent = sequences.adjacent()
    feature_values = _extract_feature_values(sequences.vocabulary)
    ids_by_template = [
        ids[:-1][is_toxic[1:] & adjacent],
        ids[1:][is_toxic[:-1] & adjacent],
    ]
    ids_by_template += [ids[is_toxic]] * (len(feature_values) - 2)
    value_counts = [
        values.take(word_ids).value_counts()
        for values, word_ids in zip(feature_values, ids_by_template)
    ]
    return [
        counts.field("values").filter(pc.greater(counts.field("counts"), 1))
        for counts in value_counts
    ]
