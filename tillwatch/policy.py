"""Business constants and thresholds shared across jobs."""

from dataclasses import dataclass

SEED = 42
TEST_SHARE = 0.2
DECISION_THRESHOLD = 0.5
HOME_COUNTRY = "USA"

MISSED_FRAUD_COST = 100
FALSE_ALARM_COST = 5

MIN_SERVING_AUC = 0.75
LATENESS_THRESHOLD_SECONDS = 3600


@dataclass(frozen=True)
class DriftPolicy:
    """Per-column significance level, and the shares of drifted columns at which drift is detected or severe."""

    significance: float = 0.05
    detected_from: float = 0.15
    severe_from: float = 0.20

    def __post_init__(self) -> None:
        if self.severe_from <= self.detected_from:
            raise ValueError(
                f"The severe threshold {self.severe_from} must be above "
                f"the drift threshold {self.detected_from}"
            )


DEFAULT_DRIFT_POLICY = DriftPolicy()
