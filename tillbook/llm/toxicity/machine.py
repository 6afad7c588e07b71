"""A second-order factorization machine over binary features (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a short vector of latent factors. Every pair of active features contributes the
inner product of their factors, so an insult and a group name can be predictive together even if neither is alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, find_segment_ids, ranges
from tillbook.llm.toxicity.sparse import SparseRows, split_into_chunks

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999

# Z-score threshold. Fewer than one in a million feature pairs is expected to exceed it by chance.
_INTERACTION_THRESHOLD = 5.0

# A feature present in every row has zero effect and variance, apart from rounding errors below this tolerance.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Gradient descent hyperparameters. The L2 penalties are relative to the loss summed over all rows."""

    rank: int = 8
    steps: int = 1000
    batch_rows: int = 256
    learning_rate: float = 0.05
    weight_penalty: float = 0.02
    factor_penalty: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. `factors` has one row per feature.

    If the `paired` mask is set, only the selected features have a row; all other factors are implicitly zero.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    paired: np.ndarray | None = None

    def _forward(
        self, features: SparseRows
    ) -> tuple[np.ndarray, SparseRows, np.ndarray]:
        """Return the probabilities, paired features and per-row factor sums.

        Squaring the factor sums gives all pairwise interactions in linear time.
        """
        paired = features if self.paired is None else features.only(self.paired)
        factor_sums = paired.row_sums(self.factors)
        interactions = np.square(factor_sums).sum(axis=1) - paired.row_sums(
            np.square(self.factors).sum(axis=1)
        )
        logits = self.bias + features.row_sums(self.weights) + interactions / 2
        return np.exp(-np.logaddexp(0, -logits)), paired, factor_sums

    def probabilities(self, features: SparseRows | np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a sparse or boolean matrix."""
        rows = features if isinstance(features, SparseRows) else SparseRows.of(features)
        return np.concatenate(
            [
                self._forward(rows.take(chunk))[0]
                for chunk in split_into_chunks(np.arange(len(rows)))
            ]
        )

    def gradients(self, features: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        probabilities, paired, factor_sums = self._forward(features)
        errors = (probabilities - labels) / len(labels)
        factor_grads = (
            paired.column_sums(errors[:, None] * factor_sums)
            - paired.column_sums(errors)[:, None] * self.factors
        )
        return [errors.sum(keepdims=True), features.column_sums(errors), factor_grads]


def _cooccurrence_sums(
    features: SparseRows, row_values: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each feature, its higher-indexed co-occurring features, and `row_values` summed over their shared rows."""
    order = np.argsort(features.columns, kind="stable")
    starts = lengths_to_offsets(np.bincount(features.columns, minlength=features.width))
    for feature in range(features.width):
        sums = np.zeros((features.width, row_values.shape[1]))
        for chunk in split_into_chunks(order[starts[feature] : starts[feature + 1]]):
            rows = find_segment_ids(features.offsets, chunk)
            lengths = features.offsets[rows + 1] - chunk - 1
            suffixes = SparseRows(
                features.columns[ranges(chunk + 1, lengths)],
                lengths_to_offsets(lengths),
                features.width,
            )
            sums += suffixes.column_sums(row_values[rows])
        others = np.flatnonzero(sums.any(axis=1))
        yield feature, others, sums[others].T


@dataclass(frozen=True)
class _TrainingSet:
    """A sparse feature matrix, its labels, and each feature's prior scale (`leeway`), or expected weight magnitude."""

    features: SparseRows
    labels: np.ndarray
    leeway: np.ndarray

    def descend(
        self, paired: np.ndarray, config: TrainingConfig
    ) -> FactorizationMachine:
        """Minimise the regularised loss with Adam. Only features in the `paired` mask get non-zero factors."""
        rng = np.random.default_rng(config.seed)
        num_rows = len(self.labels)
        num_features = len(self.leeway)
        odds = (self.labels.sum() + 0.5) / (num_rows - self.labels.sum() + 0.5)
        initial_values = [
            np.log([odds]),
            np.zeros(num_features),
            rng.normal(0, 0.01, (paired.sum(), config.rank)),
        ]
        parameters = [values.astype(np.float32) for values in initial_values]
        model = FactorizationMachine(*parameters, paired)
        penalties = [
            0,
            config.weight_penalty / np.square(self.leeway) / num_rows,
            config.factor_penalty / num_rows,
        ]
        first_moments, second_moments = (
            [np.zeros_like(values) for values in parameters] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch = rng.choice(
                num_rows, min(num_rows, config.batch_rows), replace=False
            )
            loss_grads = model.gradients(self.features.take(batch), self.labels[batch])
            lr = config.learning_rate * (1 - step / (config.steps + 1))
            lr *= (1 - _SCALE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
            for i, lr_scale in enumerate([1, self.leeway, 1 / 2]):
                gradient = (
                    loss_grads[i].astype(np.float32) + penalties[i] * parameters[i]
                )
                first_moments[i] += (1 - _MOMENTUM) * (gradient - first_moments[i])
                second_moments[i] += (1 - _SCALE_MEMORY) * (
                    np.square(gradient) - second_moments[i]
                )
                parameters[i] -= (
                    lr
                    * lr_scale
                    * first_moments[i]
                    / (np.sqrt(second_moments[i]) + 1e-8)
                )
        return model

    def interacting(self, predictions: np.ndarray) -> np.ndarray:
        """Return a mask of the features in any pair significantly correlated with an additive model's residuals."""
        residuals = self.labels - predictions
        row_variances = (np.square(residuals) + predictions * (1 - predictions)) / 2
        # A row's variance estimate is half its absolute residual. By the Cauchy-Schwarz inequality, the rows containing
        # a feature therefore give any pair a squared z-score of at most twice the sum of their absolute residuals.
        is_candidate = (
            2 * self.features.column_sums(np.abs(residuals)) > _INTERACTION_THRESHOLD**2
        )
        features = self.features.only(is_candidate)
        row_stats = np.column_stack([residuals, row_variances])
        means = features.column_sums(np.ones(len(residuals))) / len(residuals)
        marginal_sums = features.column_sums(row_stats).T
        totals = row_stats.sum(axis=0)
        # A centred binary feature and its square are both linear in the feature, so sums over non-zero entries suffice.
        slopes = np.stack([np.ones_like(means), 1 - 2 * means])
        intercepts = np.stack([-means, np.square(means)])
        centred_sums = slopes * marginal_sums + intercepts * totals[:, None]
        has_interaction = np.zeros_like(is_candidate)
        candidate_ids = np.flatnonzero(is_candidate)
        for feature, others, joint_sums in _cooccurrence_sums(features, row_stats):
            conditional_sums = (
                slopes[:, others] * joint_sums
                + intercepts[:, others] * marginal_sums[:, [feature]]
            )
            effects, variances = (
                slopes[:, [feature]] * conditional_sums
                + intercepts[:, [feature]] * centred_sums[:, others]
            )
            significant = others[
                np.square(effects)
                > _INTERACTION_THRESHOLD**2 * variances + _ROUNDING_TOLERANCE
            ]
            if len(significant):
                has_interaction[candidate_ids[[feature, *significant]]] = True
        return has_interaction


def fit_factorization_machine(
    features: SparseRows,
    labels: np.ndarray,
    prior_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorizationMachine:
    """Fit a model with a weight for every feature. `prior_scales` gives the expected magnitude of each weight.

    Features that are not predictive alone or in a pair get no factors, as these would only fit noise. Interactions
    are searched across all features, using the residuals of an additive model of only the informative ones. A model
    of all features would memorise the rows of a rare pair and mask its interaction.
    """
    labels, prior_scales, informative = (
        labels.astype(np.float32),
        prior_scales.astype(np.float32),
        prior_scales > 0.5,
    )
    full_set = _TrainingSet(features, labels, prior_scales)
    reduced_set = _TrainingSet(
        features.only(informative), labels, prior_scales[informative]
    )
    additive_model = reduced_set.descend(
        np.zeros(informative.sum(), bool), replace(config, rank=0)
    )
    return full_set.descend(
        informative
        | full_set.interacting(additive_model.probabilities(reduced_set.features)),
        config,
    )
