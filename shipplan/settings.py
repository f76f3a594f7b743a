"""Parameters of a planning run.

Nothing in the operators reads the clock: every date comes from here or from the
caller, so a run can be repeated for any past day and gives the same answer.
"""

from __future__ import annotations

import dataclasses
from datetime import date, timedelta

# Delivery-speed groups of the outbound option mapping that feed the demand file.
OUTBOUND_GROUP_TYPE = "SHIP_OPTION_GROUP_OB"

# The forecast metric that is split into packages.
SHIPMENTS_METRIC = "Forecasted Customer Shipments"


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """One planning run.

    ``as_of`` is the day the run is made for: the demand horizon starts there and
    the speed mix is measured in the Monday-to-Sunday week before its week.
    ``start_date`` is the first day of the carrier report. ``warehouse`` and
    ``legal_entity`` pick the shipment history that the mix is measured on.
    """

    as_of: date = date(2026, 3, 20)
    days_ahead: int = 3
    metric: str = SHIPMENTS_METRIC
    warehouse: str = "ZQH1"
    legal_entity: int = 407
    group_types: tuple[str, ...] = (OUTBOUND_GROUP_TYPE,)
    units_per_package: float = 1
    lag_days: int = 7
    title: str = "plan-ZQH1-2026-03-20"
    scenario: str = "scenario"
    baseline: str = "baseline"
    start_date: date = date(2026, 3, 20)
    # Span of shipment history the accuracy and backfill jobs look at.
    history_start: date = date(2026, 1, 5)
    history_end: date = date(2026, 3, 29)
    backfill_start: date = date(2026, 1, 12)
    outbound_flow: str = "OUTBOUND"

    def replace(self, **changes) -> "RunSettings":
        return dataclasses.replace(self, **changes)

    @property
    def horizon(self) -> list[date]:
        """Target days of the demand selection: as_of and days_ahead more, inclusive."""
        return [self.as_of + timedelta(days=i) for i in range(self.days_ahead + 1)]

    @property
    def report_days(self) -> list[date]:
        """Days of the carrier report: days_ahead days from start_date."""
        return [self.start_date + timedelta(days=i) for i in range(self.days_ahead)]

    @property
    def sample_days(self) -> list[date]:
        """Distinct history days the horizon's mix is measured on (at most seven)."""
        return sorted({sample_day(self.as_of, d) for d in self.horizon})


def sample_day(as_of: date, target: date) -> date:
    """The weekday of ``target`` inside the Monday-to-Sunday week before ``as_of``'s week."""
    week_start = as_of - timedelta(days=as_of.weekday())
    return week_start - timedelta(days=7) + timedelta(days=target.weekday())


STANDARD_RUN = RunSettings()
