"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the feature weights at its true positions, plus a
transition weight for each pair of adjacent labels that depends on the link type between them
(Lafferty et al., "Conditional Random Fields", 2001). Link type 0 marks the start of a sequence and
has no weights.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature `weights` and `transitions[link][previous label][label]`."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]
    converged: bool = True

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring labels using the Viterbi algorithm. Ties resolve to true."""
        best_false = best_true = 0.0
        backpointers = []
        for active_features, link in zip(features, links):
            (stay_false, to_true), (to_false, stay_true) = self.transitions[link]
            false_scores = best_false + stay_false, best_true + to_false
            true_scores = best_false + to_true, best_true + stay_true
            backpointers.append(
                (false_scores[1] >= false_scores[0], true_scores[1] >= true_scores[0])
            )
            emission_score = sum(filter(None, map(self.weights.get, active_features)))
            best_false = max(false_scores)
            best_true = max(true_scores) + emission_score

        labels, label = [], best_true >= best_false
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


@dataclass(frozen=True)
class LabelledSequences:
    """Concatenated labelled sequences. Feature `features[i]` belongs to position `owners[i]`."""

    features: np.ndarray
    owners: np.ndarray
    links: np.ndarray
    labels: np.ndarray

    def loss(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its gradients for `weights` and `transitions`."""
        positions = np.arange(len(self.links))
        scores = transitions[self.links]
        scores[:, :, 1] += np.bincount(
            self.owners, weights[self.features], len(positions)
        )[:, None]

        # The forward and backward passes are vectorised across sequences, one position per step.
        forward, backward = np.zeros((2, len(positions) + 1, 2))
        log_norms = np.zeros(len(positions))
        steps = list(self._steps())
        for idx in steps:
            alpha = (
                forward[idx, :, None] * (self.links[idx, None, None] > 0) + scores[idx]
            )
            alpha = np.logaddexp(alpha[:, 0], alpha[:, 1]) - np.log(2) * (
                self.links[idx, None] == 0
            )
            log_norms[idx] = np.logaddexp(alpha[:, 0], alpha[:, 1])
            forward[idx + 1] = alpha - log_norms[idx, None]
        for idx in reversed(steps[1:]):
            beta = scores[idx] + backward[idx + 1, None, :]
            backward[idx] = (
                np.logaddexp(beta[:, :, 0], beta[:, :, 1]) - log_norms[idx, None]
            )

        forward[0] = -np.log(2)
        residuals = np.exp(
            forward[:-1, :, None]
            + scores
            + (backward[1:] - log_norms[:, None])[:, None]
        )
        observed = positions, np.roll(self.labels, 1), self.labels
        residuals[observed] -= 1
        weight_grad = np.bincount(
            self.features, residuals[:, :, 1].sum(1)[self.owners], len(weights)
        )
        transition_grad = [
            residuals[self.links == n].sum(0) * (n > 0) for n in range(len(transitions))
        ]
        return (
            log_norms.sum() - scores[observed].sum(),
            weight_grad,
            np.array(transition_grad),
        )

    def _steps(self):
        """For each time step, yield its position in every sequence that is long enough."""
        has_next = np.append(self.links[1:] > 0, False)
        idx = np.flatnonzero(self.links == 0)
        while len(idx):
            yield idx
            idx = idx[has_next[idx]] + 1


def fit_crf(
    sequences: LabelledSequences,
    feature_names: Sequence[str],
    n_link_types: int,
    penalty: float,
    max_steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with L2 regularisation (a Gaussian prior)."""

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[: len(feature_names)], params[len(feature_names) :].reshape(
            n_link_types, 2, 2
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, weight_grad, transition_grad = sequences.loss(*unpack_params(params))
        l2_grad = penalty * params
        return (
            loss + l2_grad @ params / 2,
            np.append(weight_grad, transition_grad) + l2_grad,
        )

    params, converged = _minimise_lbfgs(
        objective, np.zeros(len(feature_names) + 4 * n_link_types), max_steps
    )
    weights, transitions = unpack_params(params)
    return LinearChainCRF(
        dict(zip(feature_names, weights.tolist())), transitions.tolist(), converged
    )


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_steps: int
) -> tuple[np.ndarray, bool]:
    """Minimise a strictly convex function with L-BFGS and return `(solution, converged)`."""
    (value, gradient), history = objective(params), deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step = (
                step
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        else:
            step = step / max(np.linalg.norm(step), 1)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = step + param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )

        while (trial := objective(params + step))[0] > value + _TOLERANCE * (
            gradient @ step
        ):
            step = step / 2
        if value - trial[0] <= _TOLERANCE * value:
            return params + step, True
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
    return params, False
