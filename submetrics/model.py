"""Business constants of the cost model, as exact decimals."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

# Reporting date used when a caller gives none: the last day of the span the
# platform's extracts cover.  Reports never read the wall clock.
DEFAULT_AS_OF = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class CostModel:
    """Unit prices and assumptions behind revenue and cost estimates.

    ai_cost_per_request / ai_cost_per_char: linear AI cost of one call.
    ad_revenue_per_impression: 4 dollars per 1,000 impressions.
    baseline_cost: infrastructure cost charged per active user-month.
    tier_*: flat AI cost per call by context size (small <= 1,000
    characters, medium <= 10,000, large above).
    fixed_cost_*: monthly staff and infrastructure cost of the platform.
    ad_impressions_per_month, ad_block_share: the ad revenue assumption.
    """

    ai_cost_per_request: Decimal = Decimal("0.01")
    ai_cost_per_char: Decimal = Decimal("0.00001")
    ad_revenue_per_impression: Decimal = Decimal("0.004")
    baseline_cost: Decimal = Decimal("0.10")
    tier_small_max_chars: int = 1000
    tier_medium_max_chars: int = 10000
    tier_small_cost: Decimal = Decimal("0.01")
    tier_medium_cost: Decimal = Decimal("0.03")
    tier_large_cost: Decimal = Decimal("0.08")
    fixed_cost_staff: Decimal = Decimal("5000.00")
    fixed_cost_infrastructure: Decimal = Decimal("20000.00")
    ad_impressions_per_month: int = 50
    ad_block_share: Decimal = Decimal("0.35")

    @property
    def fixed_cost(self) -> Decimal:
        return self.fixed_cost_staff + self.fixed_cost_infrastructure


DEFAULT_MODEL = CostModel()
