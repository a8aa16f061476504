"""Place entity resolution: impute missing place IDs and track each place's name history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.functions.numbers import finite_or_null
from casetally.functions.predicates import all_not_null
from casetally.names import PLACE_KEY, PLACE_DAY_KEY, STATE_KEY
from casetally.operators.cleaning import distinct_on_columns, replace_aliases
from casetally.operators.combining import join_dimension
from casetally.operators.series import series_window, assign_run_numbers
from casetally.rules import PANEL_RULES, PanelRules
from casetally.storage.workspace import materialize

# Place matching rules, in priority order.
MATCH_RULES = ("position", "name", "label")

_LABEL_COLUMNS = (*STATE_KEY, "county")
_MATCH_COLUMNS = (*_LABEL_COLUMNS, "latitude", "longitude")


def _build_match_keys(df: DataFrame, label: Column, rules: PanelRules) -> DataFrame:
    """Explode each row into one row per applicable match rule, with its ``rule_no`` and join ``key``."""
    latitude = finite_or_null(F.col("latitude"))
    longitude = finite_or_null(F.col("longitude"))
    has_coordinates = (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )
    keys = F.array(
        # Adding 0.0 normalizes -0.0 to 0.0.
        F.when(
            has_coordinates,
            F.array(latitude + 0.0, longitude + 0.0).cast("array<string>"),
        ),
        F.when(F.isnotnull("state"), F.array("state", "county")),
        F.when(label.isNotNull(), F.array(label)),
    )
    normalized = replace_aliases(df, "country", rules.country_aliases)
    return normalized.select("*", F.posexplode(keys).alias("rule_no", "key")).filter(
        all_not_null(["country", "key"])
    )


def impute_place_ids(reports: DataFrame, rules: PanelRules = PANEL_RULES) -> DataFrame:
    """Return the reports that lack a ``place_id``, imputing it from matching reports in the same country.

    The first rule that matches exactly one place wins and is recorded in ``matched_by``: same coordinates; same
    state and county; or the label early files use to list a county as a state, e.g. ``Adams County, OHI``.
    Otherwise the ID stays null and ``matched_by`` is ``ambiguous`` or ``none``. Both sides are deduplicated on
    the match columns first, so daily reports and duplicate rows do not fan out the join.
    """
    without_id = reports.filter(F.isnull("place_id"))
    with_id = reports.filter(F.isnotnull("place_id"))
    county_label = F.concat(
        "county", F.lit(" County, "), F.upper(F.substring("state", 1, 3))
    )
    place_lookup = (
        _build_match_keys(
            distinct_on_columns(with_id, [*_MATCH_COLUMNS, "place_id"]),
            county_label,
            rules,
        )
        .groupBy("country", "rule_no", "key")
        .agg(
            F.when(F.min("place_id") == F.max("place_id"), F.min("place_id")).alias(
                "only_place"
            )
        )
    )
    match_attributes = F.struct(*_MATCH_COLUMNS)
    unique_match_rule_no = F.when(F.isnotnull("only_place"), F.col("rule_no"))
    matches = (
        _build_match_keys(
            distinct_on_columns(without_id, _MATCH_COLUMNS).withColumn(
                "clues", match_attributes
            ),
            F.col("state"),
            rules,
        )
        .join(place_lookup, ["country", "rule_no", "key"])
        .groupBy("clues")
        .agg(
            F.min_by("only_place", unique_match_rule_no).alias("place_id"),
            F.coalesce(
                F.get(F.lit(list(MATCH_RULES)), F.min(unique_match_rule_no)),
                F.lit("ambiguous"),
            ).alias("matched_by"),
        )
    )
    imputed = join_dimension(
        without_id.drop("place_id").withColumn("clues", match_attributes),
        materialize(matches),
        ["clues"],
    )
    return imputed.select(
        *reports.columns, F.coalesce("matched_by", F.lit("none")).alias("matched_by")
    )


def with_imputed_place_ids(reports: DataFrame, imputed: DataFrame) -> DataFrame:
    """Return the full feed, replacing reports that lack a ``place_id`` with the output of :func:`impute_place_ids`."""
    return reports.filter(F.isnotnull("place_id")).union(
        imputed.select(*reports.columns)
    )


def build_name_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each place's raw country, state and county labels.

    Each day's label comes from the last row received for that day. A version is closed only when a different label
    is reported, and ``valid_to`` is exclusive.
    """
    label = F.col("label")
    daily_labels = (
        reports.filter(all_not_null([*STATE_KEY, "place_id"]))
        .groupBy(*PLACE_DAY_KEY)
        .agg(
            F.max(F.struct("received_at", F.struct(*_LABEL_COLUMNS).alias("label")))[
                "label"
            ].alias("label")
        )
    )
    versions = (
        assign_run_numbers(
            daily_labels,
            PLACE_KEY,
            continues=label == F.lag(label).over(series_window(PLACE_KEY)),
        )
        .groupBy("place_id", "run_no", label)
        .agg(
            F.min("report_date").alias("valid_from"),
            F.max("report_date").alias("last_seen"),
            F.count("*").alias("report_days"),
        )
    )
    return versions.select(
        "place_id",
        F.col("run_no").cast("int").alias("version_no"),
        "label.*",
        "valid_from",
        F.lead("valid_from").over(series_window(PLACE_KEY, "run_no")).alias("valid_to"),
        "last_seen",
        "report_days",
    )
