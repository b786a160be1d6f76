"""Run configuration: every business literal of the allocation in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Markets that get their own allocation, in report order; every other
# country, NULL and junk included, falls into the catch-all market.
MARKETS = ("US", "GB", "CA", "IN")
OTHER_MARKET = "Other"

# Date the command-line jobs analyse when no as_of is given: the sample
# history shipped with the project covers February and March 2024.
DEFAULT_AS_OF = dt.date(2024, 3, 25)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one allocation run.

    as_of      first day *not* in the window; the window is the ``days`` days
               before it (as_of - days .. as_of - 1, both inclusive).
    days       window length in days.
    offset_hours  added to a delivery timeslice to get its business day.
    advertisers   advertisers kept on the revenue side (canonical spelling).
    indirect_label  advertiser label given to indirect offers.
    trend_local   trend advertisers matched on their own market.
    trend_pooled  trend advertisers whose legacy series pool all countries.
    min_receives  delivery groups with receives <= this are dropped.
    per, rpm_lo, rpm_hi  RPM scale and the exclusive accepted band.
    base       percentage base that turns a slope into a score factor.
    """

    as_of: dt.date = DEFAULT_AS_OF
    days: int = 14
    offset_hours: int = -4
    markets: tuple[str, ...] = MARKETS
    other_market: str = OTHER_MARKET
    category: str = "push"
    indirect_offer: str = "indirect"
    indirect_label: str = "House Feed"
    advertisers: tuple[str, ...] = ("NetA", "NetB", "NetC", "NetD", "House Feed")
    trend_local: tuple[str, ...] = ("NetA",)
    trend_pooled: tuple[str, ...] = ("NetB", "NetC", "NetD")
    unknown_label: str = "Unknown"
    min_receives: int = 500
    per: int = 1000
    rpm_lo: float | None = 0.0
    rpm_hi: float = 15.0
    base: float = 100.0
    extra_spellings: tuple[str, ...] = field(default=())

    @property
    def trend_advertisers(self) -> tuple[str, ...]:
        return self.trend_local + self.trend_pooled

    @property
    def all_markets(self) -> tuple[str, ...]:
        return self.markets + (self.other_market,)

    @property
    def canonical_names(self) -> tuple[str, ...]:
        """Advertiser and network names normalized to one spelling."""
        seen: list[str] = []
        for name in self.advertisers + self.trend_advertisers + self.extra_spellings:
            if name not in seen:
                seen.append(name)
        return tuple(seen)

    @property
    def window_start(self) -> dt.date:
        return self.as_of - dt.timedelta(days=self.days)

    @property
    def window_end(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

    def with_as_of(self, as_of: dt.date | str) -> "RunConfig":
        return replace(self, as_of=to_date(as_of))

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)


def to_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class AsOfRange:
    """Inclusive range of run dates, every ``step`` days, computed together in one plan."""

    first: dt.date
    last: dt.date
    step: int = 1

    @classmethod
    def single(cls, as_of: dt.date | str) -> "AsOfRange":
        d = to_date(as_of)
        return cls(d, d)

    def fact_days(self, days: int) -> tuple[dt.date, dt.date]:
        """Days of fact data any run in the range reads."""
        return self.first - dt.timedelta(days=days), self.last - dt.timedelta(days=1)

    def dates(self) -> list[dt.date]:
        n = (self.last - self.first).days
        return [self.first + dt.timedelta(days=i) for i in range(0, n + 1, self.step)]
