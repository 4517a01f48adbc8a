"""A hidden Markov model over integer symbols, using scaled forward-backward (Rabiner, 1989)."""

from dataclasses import dataclass

import numpy as np

from shopstrata.llm.ragged import TimeMajorLayout, sequence_indices

_SELF_TRANSITION_PROB = 0.98
_TRANSITION_PRIOR = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial state, ``transitions[from, to]`` and ``emissions[symbol, state]`` probabilities.

    Expected counts stack the same three parts in one matrix, so they can be summed row by row.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def start(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise a model with sticky states and randomly perturbed symbol frequencies."""
        noise = np.random.default_rng(seed).lognormal(
            sigma=0.5, size=(len(frequencies), num_states)
        )
        emissions = frequencies[:, None] * noise
        transitions = (
            _SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_prior: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step, adding ``symbol_prior`` as emission pseudo-counts for every state."""
        num_states = counts.shape[1]
        state_probs = counts[: num_states + 1] + _TRANSITION_PRIOR
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emissions = counts[num_states + 1 :] + symbol_prior[:, None]
        return cls(state_probs[0], state_probs[1:], emissions / emissions.sum(axis=0))

    def zero_counts(self) -> np.ndarray:
        """Return a zeroed count matrix for ``add_counts``."""
        num_symbols, num_states = self.emissions.shape
        return np.zeros((1 + num_states + num_symbols, num_states))

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood, marginalised over all state paths."""
        layout = TimeMajorLayout(lengths)
        _, scales = self._forward(layout.arrange(symbols), layout)
        return np.bincount(
            sequence_indices(lengths), np.log10(scales[layout.places, 0]), len(lengths)
        )

    def add_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> None:
        """Run the E-step, adding expected initial, transition and emission counts to ``counts``."""
        layout = TimeMajorLayout(lengths)
        num_states = len(self.initial)
        symbols = layout.arrange(symbols).astype(np.intp)
        posterior, scales = self._forward(symbols, layout)
        weighted_backward = self.emissions.take(symbols, axis=0)
        weighted_backward /= scales
        transition_weights = np.zeros((num_states, num_states))
        transitions_t = self.transitions.T.copy()
        for prev, curr in layout.moves(backward=True):
            transition_weights += posterior[prev].T @ weighted_backward[curr]
            backward = weighted_backward[curr] @ transitions_t
            weighted_backward[prev] *= backward
            posterior[prev] *= backward

        counts[0] += posterior[: layout.width].sum(axis=0)
        counts[1 : num_states + 1] += transition_weights * self.transitions
        for state, weights in enumerate(posterior.T):
            counts[num_states + 1 :, state] += np.bincount(
                symbols, weights, len(self.emissions)
            )

    def _forward(
        self, symbols: np.ndarray, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return filtered state probabilities and each symbol's probability given its prefix."""
        forward = self.emissions.take(symbols, axis=0)
        scales = np.empty((len(symbols), 1))
        ones = np.ones((len(self.initial), 1))

        def update_forward(curr: slice, predicted: np.ndarray) -> None:
            step_probs = forward[curr]
            step_probs *= predicted
            step_probs /= np.dot(step_probs, ones, out=scales[curr])

        update_forward(slice(layout.width), self.initial)
        for prev, curr in layout.moves():
            update_forward(curr, forward[prev] @ self.transitions)
        return forward, scales
