"""Business rules and clustering parameters for a segmentation run."""

from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal


@dataclass(frozen=True)
class KMeansSettings:
    """K-Means parameters for customer clustering.

    Attributes:
        clusters: Number of centroids.
        starts: Number of random initializations. The one with the lowest cost is selected.
        max_iterations: Maximum number of iterations per initialization.
        tolerance: Convergence threshold (inclusive) on the sum of squared centroid shifts.
        seed: Random seed for reproducible initialization.
        groups_per_pass: Maximum number of groups fitted per pass. The rest run in later batches.
    """

    clusters: int = 4
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4
    seed: int = 7
    groups_per_pass: int = 1000

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.starts, self.max_iterations, self.groups_per_pass)
            < 1
        ):
            raise ValueError(
                "clusters, starts, iterations and groups per pass must be at least 1"
            )


@dataclass(frozen=True)
class Settings:
    """Settings for filtering sales and scoring customers.

    Attributes:
        window_start: Earliest purchase timestamp to include. Both bounds are inclusive.
        window_end: Latest purchase timestamp to include. Defaults to 00:00 on 31 August 2018.
        fill_milestones: Impute missing approval, carrier and delivery timestamps. If false, sales
            missing any of them are dropped as incomplete.
        spend_cap: Customers who spent more than this are outliers and are not scored.
        strict: Fail on malformed timestamps and on customers without spend, instead of reporting
            them and continuing.
        refit_scaling: Refit feature scaling on the current customers even if the model has saved
            scaling. The features then drift relative to the centroids as customers change.
        kmeans: K-Means parameters for customer clustering.
    """

    window_start: datetime = datetime(2017, 1, 1)
    window_end: datetime = datetime(2018, 8, 31)
    fill_milestones: bool = True
    spend_cap: Decimal = Decimal(1500)
    strict: bool = False
    refit_scaling: bool = False
    kmeans: KMeansSettings = KMeansSettings()

    def __post_init__(self) -> None:
        if self.window_start > self.window_end:
            raise ValueError("the purchase window ends before it starts")

    def until(self, end: datetime | None = None) -> "Settings":
        """Return a copy whose window ends at ``end``, by default the start of its last month."""
        month_start = datetime(self.window_end.year, self.window_end.month, 1)
        return replace(self, window_end=end or month_start)

    def with_saved_scaling(self) -> "Settings":
        """Return a copy that uses the saved scaling, so results are comparable across days."""
        return replace(self, refit_scaling=False)


DEFAULTS = Settings()
