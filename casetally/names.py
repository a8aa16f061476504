"""Column names and key values shared by all tables."""

GLOBAL_FEED = "global"
US_FEED = "us"

# Placeholder state for counts that have no state-level breakdown. It is never a subtotal.
NATIONAL_STATE = "All"

STATE_KEY = ("country", "state")
STATE_DAY_KEY = ("country", "state", "report_date")
PLACE_KEY = ("place_id",)
PLACE_DAY_KEY = ("place_id", "report_date")

MEASURES = ("confirmed", "deaths", "recovered")
CUMULATIVE_SUFFIX = "_cumulative"
CUMULATIVE_MEASURES = tuple(measure + CUMULATIVE_SUFFIX for measure in MEASURES)

DEMOGRAPHIC_FACTORS = ("population", "urban_pct", "rural_pct", "hdi")
PROFILE_VARIABLES = MEASURES + DEMOGRAPHIC_FACTORS
