"""Job settings shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Run date the catalogue entries use when no other is given.  Production
# callers always pass the real run date.
DEFAULT_AS_OF = date(2026, 5, 4)

# Scenario value of booked (worked) hours, and of planned hours.
LOGGED_SCENARIO = "Registro Horas"
PLANNED_SCENARIO = "Forecast"

# Project statuses whose hours count: running and closed.
COUNTED_STATUSES = ("En Ejecución", "Cerrado")


@dataclass(frozen=True)
class JobConfig:
    """Parameters of the eligibility rules and of the monthly average.

    ``months`` drives both the length of the trailing window and the divisor of
    the average, so the two can never disagree.  ``resolve_aliases`` maps client
    spelling variants to their canonical name before rules and grouping.

    ``collation`` (for example ``"UNICODE_CI_AI"``) makes the comparisons a
    source database would do (scenario, status, roster, client rules, and the
    grouping and maxima by client) follow that collation, as when the source
    ignores case and accents.  Each group is then spelled by its binary
    smallest name, and matching against the registry stays binary.  The
    default compares exact code points.
    """

    scenario: str = LOGGED_SCENARIO
    planned_scenario: str = PLANNED_SCENARIO
    statuses: tuple[str, ...] = COUNTED_STATUSES
    months: int = 3
    resolve_aliases: bool = False
    collation: str | None = None
