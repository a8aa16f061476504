"""State name quality checks: demographics coverage, spelling suggestions and alias resolution."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.predicates import all_not_null
from casetally.names import NATIONAL_STATE, STATE_KEY
from casetally.operators.chains import resolve_chains
from casetally.operators.cleaning import distinct_on_columns, drop_values, keep_values
from casetally.operators.combining import join_dimension
from casetally.operators.spelling import fuzzy_join_names
from casetally.rules import PANEL_RULES, PanelRules
from casetally.storage.workspace import materialize


def _get_reported_states(reports: DataFrame, count_column: str) -> DataFrame:
    return distinct_on_columns(
        reports.filter(all_not_null(STATE_KEY)), STATE_KEY, copies=count_column
    )


def check_demographics_coverage(
    summary: DataFrame, demographics: DataFrame, rules: PanelRules = PANEL_RULES
) -> DataFrame:
    """Classify every state in either table as ``matched``, ``no_demographics`` or ``no_reports``."""
    reported_states = summary.groupBy(*STATE_KEY).agg(
        F.count("*").alias("report_days"),
        F.max("report_date").alias("last_date"),
        F.max_by("confirmed_cumulative", "report_date").alias("confirmed"),
    )
    reference_states = keep_values(demographics, "country", rules.countries).withColumn(
        "listed", F.lit(True)
    )
    status = F.when(F.isnull("listed"), "no_demographics").when(
        F.isnull("last_date"), "no_reports"
    )
    return drop_values(
        reported_states.join(reference_states, list(STATE_KEY), "full"),
        "state",
        [NATIONAL_STATE],
    ).select(
        *STATE_KEY,
        status.otherwise("matched").alias("status"),
        F.zeroifnull("report_days").alias("report_days"),
        "last_date",
        "confirmed",
        "population",
    )


def suggest_spellings(
    reports: DataFrame, demographics: DataFrame, max_edit_distance: int = 2
) -> DataFrame:
    """For each state missing from ``demographics``, suggest its country's closest name within ``max_edit_distance``.

    Matching ignores leading and trailing spaces and ASCII case. Ties go to the name that sorts first.
    """
    normalized_name = F.translate(F.trim("state"), ascii_uppercase, ascii_lowercase)
    unknown_states = _get_reported_states(reports, "row_count").join(
        demographics, list(STATE_KEY), "left_anti"
    )
    unmatched = materialize(unknown_states.withColumn("name", normalized_name))
    reference_names = (
        drop_values(demographics, "state", [NATIONAL_STATE])
        .groupBy("country", normalized_name.alias("listed_name"))
        .agg(F.min("state").alias("suggested_state"))
    )
    best_matches = (
        fuzzy_join_names(
            distinct_on_columns(unmatched, ["country", "name"]),
            reference_names,
            ["country"],
            max_edit_distance,
        )
        .groupBy("country", "name")
        .agg(F.min(F.struct("distance", "suggested_state")).alias("nearest"))
    )
    suggestions = join_dimension(unmatched, best_matches, ["country", "name"])
    return suggestions.select(
        *STATE_KEY, "row_count", "nearest.suggested_state", "nearest.distance"
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Transitively resolve each old state name to its ``final_name`` within its country.

    If a name has conflicting entries, the latest wins. Undated entries count as the oldest, and ties go to the new
    name that sorts first. If a chain runs into a cycle, ``loops`` is true and there is no final name.
    """
    valid_aliases = aliases.filter(
        F.isnotnull("country") & (F.col("old_name") != F.col("new_name"))
    )
    sort_key = F.struct(F.isnull("listed_on"), -F.unix_date("listed_on"), "new_name")
    edges = valid_aliases.groupBy("country", "old_name").agg(
        F.min(sort_key)["new_name"].alias("final_name")
    )
    return resolve_chains(edges, ["country"], "old_name", "final_name").withColumn(
        "hops", F.col("hops").cast("int")
    )


def with_report_counts(name_mapping: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``report_rows``, the number of reports using each old name, to the output of :func:`resolve_alias_chains`."""
    report_counts = _get_reported_states(reports, "report_rows").withColumnRenamed(
        "state", "old_name"
    )
    return join_dimension(name_mapping, report_counts, ["country", "old_name"]).fillna(
        0, ["report_rows"]
    )


def apply_canonical_state_names(
    reports: DataFrame, name_mapping: DataFrame
) -> DataFrame:
    """Replace each state name with its canonical name. Unmapped names and cyclic aliases are left unchanged."""
    name_lookup = name_mapping.filter("NOT loops").select(
        "country", F.col("old_name").alias("state"), "final_name"
    )
    resolved = join_dimension(reports, name_lookup, STATE_KEY).withColumn(
        "state", F.coalesce("final_name", "state")
    )
    return resolved.select(*reports.columns)
