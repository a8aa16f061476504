"""Business rules for the feeds: file layouts, key normalization, the feed handover and report exclusions.

Jobs take these rules as arguments. To override one, pass a new instance: ``PanelRules(countries=("India",))``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from casetally.names import GLOBAL_FEED, US_FEED

# Maps the five CSV headers selected from a snapshot file to column names.
HEADERS = {
    "Province_State": "state",
    "Country_Region": "country",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
}
# Legacy headers of the two key columns, used by the earliest files.
EARLY_HEADERS = {"Province/State": "state", "Country/Region": "country"}

# A country filter. ``None`` selects all countries.
Countries = tuple[str, ...] | None
COUNTRIES = ("US", "China", "India")

# Names under which the global feed first reported China.
COUNTRY_ALIASES = {"Mainland China": "China", "Hong Kong": "China", "Macau": "China"}

# Ships, outlying territories and catch-all entries that the feeds list as states.
EXCLUDED_STATES = (
    "American Samoa",
    "Dadar Nagar Haveli",
    "Diamond Princess",
    "Grand Princess",
    "Guam",
    "Northern Mariana Islands",
    "Recovered",
    "Unknown",
    "Virgin Islands",
    "Wuhan Evacuee",
)

# Dates on which a country's total is known to be corrupt.
BAD_POINTS = (("US", date(2021, 2, 23)), ("India", date(2020, 6, 10)))


@dataclass(frozen=True)
class Layout:
    """One version of a feed's CSV schema.

    Attributes:
        feed: The feed this layout applies to.
        widths: Header column counts that identify this layout.
        positions: Zero-based indices of the five selected columns, which may appear there in any order.
        headers: Mapping from the accepted headers of those columns to column names.
        may_be_wider: Whether files with more columns than the largest width also match.
        repeats_match_all_cells: Whether lines are deduplicated on all columns rather than only the selected
            ones. Two counties in a state can legitimately report the same counts.
        details: Zero-based indices of additional columns that describe a place or its report.
    """

    feed: str
    widths: tuple[int, ...]
    positions: tuple[int, ...]
    headers: Mapping[str, str]
    may_be_wider: bool = False
    repeats_match_all_cells: bool = True
    details: Mapping[str, int] = field(default_factory=dict)


LAYOUTS = (
    Layout(
        GLOBAL_FEED,
        widths=(6, 8),
        positions=(0, 1, 3, 4, 5),
        headers=HEADERS | EARLY_HEADERS,
        details={"last_update": 2, "latitude": 6, "longitude": 7},
    ),
    Layout(
        GLOBAL_FEED,
        widths=(12, 14),
        positions=(2, 3, 7, 8, 9),
        headers=HEADERS,
        details={
            "place_code": 0,
            "county": 1,
            "last_update": 4,
            "latitude": 5,
            "longitude": 6,
        },
    ),
    Layout(
        US_FEED,
        widths=(8,),
        positions=(0, 1, 5, 6, 7),
        headers=HEADERS,
        may_be_wider=True,
        repeats_match_all_cells=False,
        details={"last_update": 2, "latitude": 3, "longitude": 4, "tested": 8},
    ),
)


@dataclass(frozen=True)
class PanelRules:
    """Rules for cleaning the two feeds and merging them into one panel.

    Attributes:
        countries: Canonical names of the countries to keep, or ``None`` for all.
        country_aliases: Mapping from legacy country names in the global feed to canonical names.
        undivided_countries: Countries whose rows without a state are national counts.
        handover_country: The country that moved from the global feed to a dedicated feed.
        global_from: First date on which the global feed is the source for that country.
        global_until: Last date on which the global feed is the source for that country.
        national_until: Last date on which that country's data is too unreliable to break down by state.
    """

    countries: Countries = COUNTRIES
    country_aliases: Mapping[str, str] = field(default_factory=COUNTRY_ALIASES.copy)
    undivided_countries: tuple[str, ...] = ("India",)
    handover_country: str = "US"
    global_from: date = date(2020, 1, 22)
    global_until: date = date(2020, 4, 11)
    national_until: date = date(2020, 3, 21)

    def as_written(self, *countries: str) -> list[str]:
        """Return every raw country name in the global feed that normalizes to one of ``countries``."""
        names = dict.fromkeys([*countries, *self.country_aliases])
        return [
            name for name in names if self.country_aliases.get(name, name) in countries
        ]


@dataclass(frozen=True)
class ReportRules:
    """Exclusions and bin count for the report tables. The exported summary is not filtered."""

    excluded_states: tuple[str, ...] = EXCLUDED_STATES
    bad_points: tuple[tuple[str, date], ...] = BAD_POINTS
    bins: int = 50


PANEL_RULES = PanelRules()
REPORT_RULES = ReportRules()
