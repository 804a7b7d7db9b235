"""Business rules and model settings shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# The settings an analyst can choose from: risk thresholds in percent, and value percentiles.
RISK_PERCENTS = tuple(range(10, 91, 5))
VALUE_PERCENTILES = tuple(range(10, 91, 10))

# Ages outside these inclusive bounds are treated as data errors.
MIN_AGE = 14
MAX_AGE = 75


def _require_between(name: str, value: float, low: float, high: float) -> None:
    if not low <= value <= high:
        raise ValueError(f"{name} must be between {low} and {high}, got {value}")


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters for the churn model.

    Attributes:
        max_rounds: Maximum number of boosting rounds (trees).
        patience: Rounds without a hold-out AUC improvement before early stopping.
        learning_rate: Shrinkage factor applied to each tree's Newton step.
        depth: Number of splits per tree.
        l2: L2 regularization on leaf values.
        max_bins: Maximum number of bins per numeric feature.
        staggered: Whether to pipeline training, so that a tree selects its splits while the
            preceding trees are still being built and a round takes one pass over the data instead
            of ``depth`` + 1. Leaves are always fitted to the residuals of all earlier trees.
    """

    max_rounds: int = 1000
    patience: int = 50
    learning_rate: float = 0.05
    depth: int = 6
    l2: float = 3.0
    max_bins: int = 256
    staggered: bool = True

    def __post_init__(self) -> None:
        for name in ("max_rounds", "patience", "learning_rate", "l2"):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive, got {getattr(self, name)}")
        _require_between("depth", self.depth, 1, 8)
        _require_between("max_bins", self.max_bins, 2, 256)


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        reference_date: As-of date of the run.
        churn_days: A user inactive for more than this many days is labelled as churned.
        scoring_interval_days: Days between consecutive scoring runs.
        risk_threshold: Churn probability at or above which a user is high-risk.
        value_percentile: Lifetime value percentile at or above which a user is high-value.
        friction_limit: Error and failure rate above which a user is considered frustrated.
        decision_threshold: Classification threshold on churn probability, used in evaluation.
        paid_channels: Paid acquisition channels.
        test_share: Fraction of users held out from training.
        churner_weight: Class weight of churned users in training; active users have weight 1.
        seed: Random seed for splits, sampling and experiment arm assignment.
        boosting: Model training hyperparameters.
    """

    reference_date: date = date(2026, 5, 12)
    churn_days: int = 30
    scoring_interval_days: int = 7
    risk_threshold: float = 0.4
    value_percentile: int = 50
    friction_limit: float = 0.3
    decision_threshold: float = 0.5
    paid_channels: tuple[str, ...] = tuple(
        f"affiliate_{number}" for number in range(1, 10)
    )
    test_share: float = 0.2
    churner_weight: float = 2.0
    seed: int = 42
    boosting: BoostingParams = BoostingParams()

    def __post_init__(self) -> None:
        _require_between("risk_threshold", self.risk_threshold, 0.1, 0.9)
        _require_between("value_percentile", self.value_percentile, 10, 90)
        _require_between("friction_limit", self.friction_limit, 0, 1)
        _require_between("test_share", self.test_share, 0, 1)

    @property
    def cutoff_date(self) -> date:
        """First day of the churn label window; features end just before it to avoid leakage."""
        return self.reference_date - timedelta(days=self.churn_days)

    @property
    def previous_run_date(self) -> date:
        """Date of the previous scoring run."""
        return self.reference_date - timedelta(days=self.scoring_interval_days)


DEFAULT_SETTINGS = Settings()
