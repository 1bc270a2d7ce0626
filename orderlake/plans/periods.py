"""Date configuration for tables, reports and models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

Period = tuple[date, date]


@dataclass(frozen=True)
class Periods:
    """Inclusive date ranges and the train/test cutoff.

    ``calendar`` is the range of the date dimension; reports that join to it exclude sales outside this range.
    ``charted`` is the period of stable sales shown in charts, and ``typical`` is the baseline for normal daily
    volume. Models and smoothing priors are fitted on data before ``cutoff`` and evaluated on the rest.
    """

    calendar: Period = (date(2016, 1, 1), date(2018, 12, 31))
    charted: Period = (date(2017, 1, 1), date(2018, 8, 31))
    typical: Period = (date(2017, 10, 1), date(2017, 11, 15))
    cutoff: date = date(2018, 5, 1)

    def __post_init__(self) -> None:
        for start, end in (self.calendar, self.charted, self.typical):
            if start > end:
                raise ValueError(
                    f"The period from {start} to {end} ends before it begins."
                )

    def described(self) -> dict[str, str]:
        """Return the settings as strings for the run log."""
        date_ranges = {
            name: "{}/{}".format(*getattr(self, name))
            for name in ("calendar", "charted", "typical")
        }
        return {**date_ranges, "cutoff": str(self.cutoff)}
