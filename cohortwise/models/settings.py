"""Model families and their hyperparameters."""

from dataclasses import dataclass
from typing import ClassVar


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression. Minimizes ``c`` * total log-loss + half the sum of squared coefficients."""

    family: ClassVar[str] = "logistic"
    c: float = 2.466


@dataclass(frozen=True)
class BoostedTrees:
    """Depth-limited gradient-boosted trees.

    Each tree subsamples rows and columns at the rates ``row_share`` and ``column_share``, seeded by its index and
    ``seed``. Let G and H be the sums of a node's residuals and Hessians, and S be G soft-thresholded by ``l1``. The
    leaf value is ``learning_rate`` * S / (H + ``l2``), and the split gain is the increase in S^2 / (H + l2). Each child
    must have H >= ``min_child_weight`` and at least ``min_leaf_rows`` rows. Numeric features are discretized into
    ``bins`` quantile bins, and each row's residual and Hessian are quantized to ``precision`` fractional bits.
    """

    family: ClassVar[str] = "boosted"
    trees: int = 100
    depth: int = 3
    leaves: int | None = None
    learning_rate: float = 0.15
    row_share: float = 0.84
    column_share: float = 0.5
    min_child_weight: float = 1
    min_leaf_rows: int = 1
    l1: float = 0.0
    l2: float = 1.0
    bins: int = 32
    precision: int = 16
    seed: int = 0

    def __post_init__(self):
        if (
            min(
                self.trees,
                self.depth,
                self.bins - 1,
                1 if self.leaves is None else self.leaves,
            )
            < 1
        ):
            raise ValueError("Boosting needs a tree, a level, a leaf and two bins.")
        if not (
            0 < self.row_share <= 1
            and 0 < self.column_share <= 1
            and min(self.l1, self.l2) >= 0
        ):
            raise ValueError(
                "Shares must be above 0 and at most 1, and penalties must not be negative."
            )


@dataclass(frozen=True)
class LeafLimitedTrees(BoostedTrees):
    """Gradient-boosted trees grown leaf-wise, splitting the highest-gain leaf until the ``leaves`` limit is reached."""

    family: ClassVar[str] = "leafwise"
    depth: int = 12
    leaves: int = 15
    learning_rate: float = 0.1
    row_share: float = 0.78
    column_share: float = 0.56
    min_child_weight: float = 0
    min_leaf_rows: int = 27


@dataclass(frozen=True)
class NeuralNetwork:
    """A multilayer perceptron with two hidden layers and 'relu' or 'tanh' activation.

    Adam minimizes the mean log-loss plus ``l2`` / 400 times the sum of squared weights, using ``batches`` mini-batches
    per epoch for up to ``epochs`` epochs. Training stops early when holdout accuracy has not improved for more than
    ``patience`` consecutive epochs, and the weights from the best epoch are kept.
    """

    family: ClassVar[str] = "neural"
    first_units: int = 32
    second_units: int = 16
    activation: str = "relu"
    l2: float = 1e-4
    learning_rate: float = 0.01
    epochs: int = 500
    batches: int = 5
    patience: int = 10

    def __post_init__(self):
        if min(self.first_units, self.second_units, self.epochs, self.batches) < 1:
            raise ValueError(
                "A network needs a unit in each layer, an epoch and a batch."
            )


@dataclass(frozen=True)
class Ridge(Logistic):
    """Ridge regression. ``c`` weights the sum of squared errors relative to the sum of squared coefficients."""

    family: ClassVar[str] = "linear"


@dataclass(frozen=True)
class RandomForest:
    """Averaged regression trees, each subsampling rows and columns at the rates ``row_share`` and ``column_share``."""

    family: ClassVar[str] = "forest"
    trees: int = 30
    depth: int = 6
    row_share: float = 0.632
    column_share: float = 0.9
    min_leaf_rows: int = 20


ModelSettings = Logistic | BoostedTrees | NeuralNetwork | RandomForest
# FAMILIES holds the outcome classifiers; ALL_FAMILIES adds the regression-only models.
FAMILIES = {
    settings_cls.family: settings_cls
    for settings_cls in (BoostedTrees, LeafLimitedTrees, Logistic, NeuralNetwork)
}
ALL_FAMILIES = FAMILIES | {
    settings_cls.family: settings_cls for settings_cls in (Ridge, RandomForest)
}
