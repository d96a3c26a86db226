"""Configuration for a training run."""

from dataclasses import dataclass

from widesift.operators.sampling import SEED

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
BOOSTING = "gradient_boosting"

NEWTON = "newton"
LBFGS = "lbfgs"


@dataclass(frozen=True)
class Settings:
    """Validation settings and hyperparameters. Ties between ``candidates`` go to the first listed.

    Both ``logistic_solver`` options minimise the same objective. ``newton`` takes about ten passes,
    and each task holds the full Hessian (32 MB for 2,048 features). ``lbfgs`` does not store the
    Hessian, but takes hundreds of passes and converges less precisely.
    """

    seed: int = SEED
    validation_share: float = 0.2
    n_folds: int = 5
    candidates: tuple[str, ...] = (LOGISTIC, FOREST, BOOSTING)
    logistic_solver: str = NEWTON
    max_iterations: int = 1_000
    n_trees: int = 50
    forest_depth: int = 12
    n_rounds: int = 50
    boosting_depth: int = 3
    learning_rate: float = 0.1


DEFAULT_SETTINGS = Settings()
