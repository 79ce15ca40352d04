"""Business settings for row validation and loan recovery."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    """Validation limits and recovery thresholds.

    Attributes:
        max_mob: Maximum valid number of months on book; later payments are quarantined.
        sentinel_date: Placeholder that source systems write for a missing payment date.
        breakeven: Multiple of the advance at which a loan or cohort counts as recovered.
        target: The lender's target multiple of the advance.
        seasoned_mob: Months on book at which a cohort that is still collecting counts as seasoned.
        top_k: Number of top-performing cohorts aggregated in the portfolio summary.
        keep_sign: Parse a leading dash as a minus sign, so that refunds are negative.
        extra_date_formats: Spark datetime patterns to try after the built-in formats.
    """

    max_mob: int = 24
    sentinel_date: datetime = datetime(1970, 1, 1)
    breakeven: Decimal = Decimal("1.0")
    target: Decimal = Decimal("1.3")
    seasoned_mob: int = 12
    top_k: int = 3
    keep_sign: bool = False
    extra_date_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Thresholds are compared with exact amounts, so use Decimal to avoid floating-point error.
        object.__setattr__(self, "breakeven", Decimal(str(self.breakeven)))
        object.__setattr__(self, "target", Decimal(str(self.target)))
        object.__setattr__(self, "extra_date_formats", tuple(self.extra_date_formats))
        if self.max_mob < 0:
            raise ValueError("max_mob must not be negative")
        if not 0 < self.breakeven <= self.target:
            raise ValueError("breakeven must be above 0 and at most target")


DEFAULT_POLICY = Policy()
