"""A linear-chain conditional random field (CRF) for word-level language identification.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from myolake.llm.word_features import FEATURE_BITS, WordReader, Words, feature_indices

# Sequences are split into lanes of this many words for vectorized message passing.
_LANE_WORDS = 128

# Minimum document frequency in a language's training texts for a word to enter its lexicon.
_LEXICON_MIN_TEXTS = 3

_RUNS_PER_STEP = 64
_MAX_RUN_WORDS = 40
_LEARNING_RATE = 0.1


@dataclass
class LanguageCrf:
    """A trained CRF. Every matrix has one column per entry in `languages`.

    Attributes:
        lexicon: Sorted hashes of the words that are common in at least one language.
        listed: Language membership indicators for each lexicon word.
        weights: Feature weights, with one row per hashed affix, n-gram and lexicon word.
        listed_weights: Weights for membership in each language's lexicon.
        transitions: Transition scores from the row's language to the column's language.
    """

    languages: list[str]
    lexicon: np.ndarray
    listed: np.ndarray
    weights: np.ndarray
    listed_weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: Words) -> np.ndarray:
        """Compute the emission score for each word and language."""
        features, membership = self._word_features(words)
        char_scores = sum(self.weights.take(row, axis=0) for row in words.ngrams)
        word_scores = sum(self.weights.take(row, axis=0) for row in features)
        return (
            np.add.reduceat(char_scores, words.firsts)
            + word_scores
            + membership @ self.listed_weights
        )

    def marginals(
        self, emissions: np.ndarray, is_sequence_start: np.ndarray
    ) -> np.ndarray:
        """Compute each word's marginal language probabilities given its full sequence."""
        return _normalize_rows(
            np.prod(self._forward_backward(emissions, is_sequence_start), axis=0)
        )

    def gradients(self, words: Words, labels: np.ndarray) -> list[tuple]:
        """Compute the sparse gradients of one sequence's log-likelihood.

        Returns (row indices, gradient) pairs for `weights`, `listed_weights` and `transitions`.
        """
        is_sequence_start = np.arange(len(labels)) == 0
        forward, potentials, backward = self._forward_backward(
            self.emissions(words), is_sequence_start
        )
        targets = np.eye(len(self.languages))[labels]
        residuals = targets - _normalize_rows(forward * potentials * backward)

        left = (forward * potentials)[:-1]
        right = (potentials * backward)[1:]
        exp_transitions = np.exp(self.transitions)
        left = left / ((left @ exp_transitions) * right).sum(axis=1, keepdims=True)
        transition_grad = (
            targets[:-1].T @ targets[1:] - (left.T @ right) * exp_transitions
        )

        features, membership = self._word_features(words)
        char_residuals = np.repeat(residuals, words.ends - words.starts + 1, axis=0)
        rows, inverse = np.unique(
            np.append(features, words.ngrams), return_inverse=True
        )
        contributions = np.concatenate(
            [residuals] * len(features) + [char_residuals] * len(words.ngrams)
        )
        weight_grad = np.column_stack(
            [np.bincount(inverse, column) for column in contributions.T]
        )
        lang_indices = np.arange(len(self.languages))
        return [
            (rows, weight_grad),
            (lang_indices, membership.T @ residuals),
            (lang_indices, transition_grad),
        ]

    def _word_features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self.lexicon, words.hashes, side="right") - 1
        indices[self.lexicon[indices] != words.hashes] = 0
        return (
            np.vstack([words.affixes, feature_indices(self.lexicon[indices])]),
            self.listed[indices],
        )

    def _forward_backward(
        self, emissions: np.ndarray, is_sequence_start: np.ndarray
    ) -> list[np.ndarray]:
        """Return the forward messages, emission potentials and backward messages for each word."""
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        is_sequence_end = np.roll(is_sequence_start, -1)
        backward = _messages(
            potentials[::-1], is_sequence_end[::-1], exp_transitions.T
        )[::-1]
        return [
            _messages(potentials, is_sequence_start, exp_transitions),
            potentials,
            backward,
        ]


def train(
    examples: Sequence[tuple[str, str]], steps_per_language: int = 50
) -> LanguageCrf:
    """Fit a CRF to (language, text) pairs, maximizing the conditional likelihood with AdaGrad.

    The texts are monolingual, so each step concatenates sampled word spans into a synthetic
    code-switched text. Texts with no words are skipped.
    """
    reader = WordReader()
    rng = np.random.default_rng(0)
    valid_examples = [
        (language, text) for language, text in examples if any(map(str.isalpha, text))
    ]
    languages = sorted({language for language, _ in valid_examples})
    texts_by_lang = [[] for _ in languages]
    hashes_by_lang = [[] for _ in languages]
    for language, text in valid_examples:
        words = reader.read(text)
        label = languages.index(language)
        texts_by_lang[label].append((text, words.starts, words.ends))
        hashes_by_lang[label].append(np.unique(words.hashes))

    n_langs = len(languages)
    params = [
        np.zeros((n_rows, n_langs), np.float32)
        for n_rows in (2**FEATURE_BITS, n_langs, n_langs)
    ]
    model = LanguageCrf(languages, *_build_lexicon(hashes_by_lang), *params)
    squared_grad_sums = [np.full_like(param, 1e-2) for param in params]
    for _ in range(steps_per_language * n_langs if n_langs > 1 else 0):
        text, labels = _sample_code_switched_text(texts_by_lang, rng)
        gradients = model.gradients(reader.read(text), labels)
        for param, squared_grad_sum, (rows, grad) in zip(
            params, squared_grad_sums, gradients
        ):
            squared_grad_sum[rows] += grad * grad
            param[rows] += _LEARNING_RATE * grad / np.sqrt(squared_grad_sum[rows])
    return model


def _build_lexicon(
    hashes_by_lang: list[list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted word hashes and their language membership. Entry 0 is for unknown words."""
    doc_freqs = (
        np.unique(np.concatenate(doc_hashes), return_counts=True)
        for doc_hashes in hashes_by_lang
    )
    common_hashes = [
        hashes[counts >= _LEXICON_MIN_TEXTS] for hashes, counts in doc_freqs
    ]
    lexicon = np.unique(np.concatenate([np.zeros(1, np.uint32), *common_hashes]))
    membership = np.array(
        [np.isin(lexicon, hashes) for hashes in common_hashes], np.float32
    )
    return lexicon, np.ascontiguousarray(
        membership.reshape(len(common_hashes), len(lexicon)).T
    )


def _sample_code_switched_text(
    texts_by_lang: list[list], rng: np.random.Generator
) -> tuple[str, np.ndarray]:
    labels = rng.integers(len(texts_by_lang), size=_RUNS_PER_STEP)
    spans = []
    word_counts = []
    for label in labels:
        text, starts, ends = texts_by_lang[label][
            rng.integers(len(texts_by_lang[label]))
        ]
        n_words = min(rng.integers(1, _MAX_RUN_WORDS + 1), len(starts))
        first_word = rng.integers(len(starts) - n_words + 1)
        spans.append(text[starts[first_word] : ends[first_word + n_words - 1]])
        word_counts.append(n_words)
    return " ".join(spans), np.repeat(labels, word_counts)


def _messages(
    potentials: np.ndarray, is_sequence_start: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each word, up to a scale factor.

    Each lane depends on the final message of the previous lane, so all lanes start from an
    estimate and iterate until those messages converge. Convergence is fast because the influence
    of distant words decays.
    """
    n_words, n_labels = potentials.shape
    padding = -n_words % _LANE_WORDS
    n_lanes = (n_words + padding) // _LANE_WORDS
    padded = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    lane_potentials = np.ascontiguousarray(
        padded.reshape(n_lanes, _LANE_WORDS, n_labels).transpose(1, 2, 0)
    )
    reset_mask = np.pad(is_sequence_start, (0, padding)).reshape(n_lanes, _LANE_WORDS).T
    messages = np.empty_like(lane_potentials)
    incoming = np.ones((n_labels, n_lanes), lane_potentials.dtype)
    for _ in range(n_lanes):
        message = incoming
        for step in range(_LANE_WORDS):
            messages[step] = np.where(reset_mask[step], 1, message)
            belief = messages[step] * lane_potentials[step]
            message = exp_transitions.T @ (belief / belief.sum(axis=0))
        prev_incoming = incoming
        incoming = np.roll(message, 1, axis=1)
        if np.allclose(prev_incoming[:, 1:], incoming[:, 1:], rtol=1e-6, atol=0):
            break
    return messages.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
