"""Run clock and business policy defaults.

Every job runs against one fixed instant (``as_of``) so that all of its
windows agree and Catalyst sees literals it can fold and push down.  The
clock is never read from the machine.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc

#: Default run instant of the jobs: 2022-07-27 15:00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2022, 7, 27, 15, 0, 0, tzinfo=UTC)

SECONDS_PER_DAY = 86400


def _as_utc(value) -> dt.datetime:
    if isinstance(value, RunClock):
        return value.instant
    if isinstance(value, str):
        text = value.strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        parsed = dt.datetime.fromisoformat(text)
    elif isinstance(value, dt.datetime):
        parsed = value
    elif isinstance(value, dt.date):
        parsed = dt.datetime(value.year, value.month, value.day)
    else:
        raise TypeError(f"cannot read a run instant from {value!r}")
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=UTC)
    return parsed.astimezone(UTC)


@dataclass(frozen=True)
class RunClock:
    """The instant a job runs at, with the derived dates it needs.

    ``now`` is the epoch second, ``today`` (T) the UTC calendar date.
    """

    instant: dt.datetime

    @classmethod
    def of(cls, as_of=None) -> "RunClock":
        if isinstance(as_of, RunClock):
            return as_of
        return cls(_as_utc(DEFAULT_AS_OF if as_of is None else as_of))

    @property
    def now(self) -> int:
        return int(self.instant.timestamp())

    @property
    def today(self) -> dt.date:
        return self.instant.date()

    def day(self, offset: int) -> dt.date:
        """T plus ``offset`` days."""
        return self.today + dt.timedelta(days=offset)

    def midnight_epoch(self, offset: int = 0) -> int:
        """Epoch second of 00:00:00 UTC on T plus ``offset`` days."""
        d = self.day(offset)
        return int(dt.datetime(d.year, d.month, d.day, tzinfo=UTC).timestamp())

    @property
    def run_date(self) -> str:
        return self.today.isoformat()

    @property
    def week_start(self) -> dt.date:
        """Latest Tuesday on or before T (Monday is weekday 0)."""
        return self.today - dt.timedelta(days=(self.today.weekday() - 1) % 7)

    @property
    def weekday(self) -> int:
        """Weekday of T, Monday = 0 ... Sunday = 6."""
        return self.today.weekday()

    @property
    def stamp(self) -> str:
        """Folder-safe text of the instant, for output partitions."""
        return self.instant.strftime("%Y-%m-%dT%H%M%SZ")


# Cuisine tags whose products take part in markdowns.
ALLOWED_CUISINES = ("chinese", "mainstream", "japanese", "korean")


@dataclass(frozen=True)
class ExpiryPolicy:
    """Thresholds of the expiry-control job."""

    department: str = "13"
    storage_type: str = "R"
    storage_class: int = 2
    category_range: tuple = (1300, 1399)
    receipt_lag_days: int = 4
    sales_days: int = 3
    available_org: int = 4  # org whose DOI uses available units, not lot units
    availability_since: dt.date = dt.date(2022, 5, 15)
    cuisines: tuple = ALLOWED_CUISINES
    # Margin tiers of rows without a run rate: (minimum margin, discount).
    margin_tiers: tuple = ((38.0, 15.0), (32.0, 10.0))
    fallback_discount: float = 5.0
    # Options, all off by default.  A lot has one booking, the sum of all days:
    sum_bookings: bool = False
    # Lots pair only with the catalog rows of their own site:
    match_site: bool = False
    # A restriction of a two-digit category holds for its whole department:
    match_department: bool = False


@dataclass(frozen=True)
class ClearancePolicy:
    """Thresholds of the clearance job."""

    storage_classes: tuple = (1, 2, 3)
    min_category_id: int = 299
    cuisines: tuple = ALLOWED_CUISINES
    excluded_departments: tuple = ("01", "02")
    chilled_range: tuple = (1300, 1399)
    # Days to ship from which the four-day sales window applies.
    long_window_days_chilled: int = 21
    long_window_days_other: int = 30
    chilled_sell_through_offset: float = 2.0
    # Ladder: (minimum sell-through, steps added); below the last, max_steps.
    ladder: tuple = ((0.95, 0), (0.85, 1), (0.75, 2), (0.65, 3))
    max_steps: int = 4
    short_life_days: int = 21
    near_ship_days: int = 30
    steps: tuple = (5.0, 2.5, 1.25)  # short life, near ship, otherwise
    cap: float = 75.0
    snap: float = 5.0
    flash_quantity: int = 10
    flash_view_pos: int = 99
    max_order_quantity: int = 5
    reason: str = "Clearance"
    # Options, all off by default.  Lots pair only with the demand of their own site:
    match_site: bool = False
    # A promoted SKU without recent sales gets all steps instead of dropping out:
    stalled_as_zero: bool = False
    # The discount falls by a tenth at a sell-through of ``fast_sell_through``:
    ease_fast_sellers: bool = False
    fast_sell_through: float = 2.0
    # A restriction of a two-digit category holds for its whole department:
    match_department: bool = False


@dataclass(frozen=True)
class Slot:
    """One time slot of the special-price schedule.

    ``org_id`` None is the default for orgs that have no row of their own for
    this slot name.  ``weekdays`` lists the weekdays (Monday = 0) it runs on.
    The limit is ``rint(share * qty_to_clear) + extra_units``.
    """

    slot: str
    org_id: int | None
    start_clock: str
    end_clock: str
    is_flash: str
    share: float
    extra_units: int
    end_day_offset: int = 0
    weekdays: tuple = (0, 1, 2, 3, 4, 5, 6)


MON, TUE, WED, THU, FRI, SAT, SUN = range(7)


def _slots(name, orgs, start, end, flash, share, extra, offset=0, weekdays=(0, 1, 2, 3, 4, 5, 6)):
    return [Slot(name, o, start, end, flash, share, extra, offset, weekdays) for o in orgs]


# Special-price schedule per org and weekday.
DEFAULT_SLOTS = tuple(
    _slots("base", [1, 2, 4], "12:00:00", "12:59:00", "Y", 0.3, 1)
    + _slots("base", [10, 25], "20:00:00", "23:59:00", "Y", 0.3, 1)
    + _slots("base", [15], "19:00:00", "23:59:00", "Y", 0.3, 1, weekdays=(MON, WED, THU, SAT, SUN))
    + _slots("base", [17], "19:00:00", "23:59:00", "Y", 0.3, 1, weekdays=(MON, WED, SUN))
    + _slots("base", [23], "19:00:00", "23:59:00", "Y", 0.3, 1, weekdays=(MON, WED, THU))
    + _slots("base", [None], "19:00:00", "23:59:00", "Y", 0.3, 1)
    + _slots("evening", [1], "19:00:00", "23:59:00", "Y", 0.4, 0)
    + _slots("evening", [2, 4, 25], "20:00:00", "23:59:00", "Y", 0.4, 0)
    + _slots("afternoon", [1], "13:00:00", "18:59:00", "N", 0.2, 1)
    + _slots("afternoon", [2, 4], "13:00:00", "19:59:00", "N", 0.2, 1)
    + _slots("afternoon", [25], "12:00:00", "19:59:00", "N", 0.2, 1)
    + _slots("overnight", [1, 2, 4, 25], "23:59:59", "10:59:59", "N", 0.1, 1, offset=1)
    + _slots("overnight", [10, 15], "23:59:59", "10:59:00", "N", 0.3, 1, offset=1)
    + _slots("overnight", [7, 17, 23], "23:59:59", "13:29:00", "N", 0.3, 1, offset=1)
    + _slots("late", [10], "14:30:00", "19:59:00", "N", 0.3, 1)
    + _slots("late", [7, 15, 17, 23], "14:30:00", "18:59:00", "N", 0.3, 1)
)

# Region routes: (source org, output org, region code).
DEFAULT_ROUTES = (
    (1, 1, "BA"),
    (2, 2, "LA"),
    (4, 4, "WA"),
    (10, 10, "TX"),
    (7, 7, "NY"),
    (15, 15, "IL"),
    (23, 23, "FL"),
    (7, 12, "MA"),
)


@dataclass(frozen=True)
class Publishing:
    """Fixed values of the expiry-control upload feed."""

    start_time: str = "2022-07-28 00:01:00"
    end_time: str = "2022-07-30 23:59:00"
    special_price: float = 1.0
    max_order_quantity: int = 5
    reason: str = "Expiring Control"
    is_lighting_deal: str = "Y"
    price_priority: str = "N"


@dataclass(frozen=True)
class Policies:
    expiry: ExpiryPolicy = field(default_factory=ExpiryPolicy)
    clearance: ClearancePolicy = field(default_factory=ClearancePolicy)
    slots: tuple = DEFAULT_SLOTS
    routes: tuple = DEFAULT_ROUTES
    publishing: Publishing = field(default_factory=Publishing)
