"""Judging captures by the URL list as it stood when they were fetched, in built-in functions only.

A list is a log of dated entries: ``pattern``, ``action`` and ``listed_on``. A pattern such as ``example.com/shop``
covers its host with all subdomains, and its path with everything below. The action ``block`` or ``allow`` holds from
the start of its day in UTC until the pattern's next entry; ``lift`` ends the one before and puts none in its place.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetally.functions.calendar import utc_date
from casetally.llm.frames import left_join_null_safe, checkpoint

# From weakest to strongest. Of a pattern's entries on one day, the strongest holds.
ACTIONS = ("lift", "allow", "block")

# Optional scheme and user, the host, an optional port, and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# Intervals meet captures within periods of this many days, so a capture meets few of a pattern's many intervals.
_PERIOD_DAYS = 32


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, in normal form, with each ``action`` that held from ``valid_from`` until before ``valid_to``.

    The last interval is open, with a null end. An entry that restates the action in force begins no new interval.
    Entries without a host, a date or a known action are ignored.
    """
    strength = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    # With one row per pattern and day, the calendar bounds what the windows below have to sort.
    daily = (
        entries.filter(
            (strength > 0)
            & F.isnotnull("listed_on")
            & (F.size(_reversed_host_labels(F.col("pattern"))) > 0)
        )
        .groupBy(
            _pattern(
                _reversed_host_labels(F.col("pattern")),
                _path_segments(F.col("pattern")),
            ).alias("pattern"),
            F.col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(
            F.get(F.lit(list(ACTIONS)), (F.max(strength) - 1).cast("int")).alias(
                "action"
            )
        )
    )
    history = Window.partitionBy("pattern").orderBy("valid_from")
    changes = daily.withColumn("before", F.lag("action").over(history)).filter(
        "NOT action <=> before"
    )
    intervals = changes.select(
        "pattern",
        "action",
        "valid_from",
        F.lead("valid_from").over(history).alias("valid_to"),
    )
    return intervals.filter(F.col("action") != "lift")


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked``, and the deciding interval's columns, to rows with a ``url`` and a ``fetched_at``.

    Of the patterns that cover a capture at its fetch time, the one with the longest host decides, and then the one
    with the longest path. Hosts ignore case, ports and a last dot; paths match by whole segments, as written.
    A capture that no pattern covers, or that lacks a host or a time, is not blocked and has nulls for the interval.
    Every row comes back once, repeated rows as often as they came.
    """
    intervals = checkpoint(build_validity_intervals(entries))
    depths = [
        F.zeroifnull(F.max(F.size(parts(F.col("pattern")))))
        for parts in (_reversed_host_labels, _path_segments)
    ]
    most_labels, most_segments = intervals.agg(*depths).first()

    # Captures that no pattern of this list could tell apart are judged as one.
    visit = {
        "labels": F.slice(_reversed_host_labels(F.col("url")), 1, most_labels),
        "segments": F.slice(_path_segments(F.col("url")), 1, most_segments),
        "day": utc_date(F.col("fetched_at")),
    }
    visits = checkpoint(
        captures.select(*[value.alias(name) for name, value in visit.items()])
        .dropna()
        .distinct()
    )
    periods = sorted(
        row[0] for row in visits.select(_date_bucket(F.col("day"))).distinct().collect()
    )

    def overlaps(period: Column) -> Column:
        return (_date_bucket(F.col("valid_from")) <= period) & F.coalesce(
            period <= _date_bucket(F.col("valid_to")), F.lit(True)
        )

    by_period = intervals.withColumn(
        "period", F.explode(F.filter(F.lit(periods).cast("array<long>"), overlaps))
    )
    covering = _pattern(
        F.slice("labels", 1, F.col("host_depth") + 1),
        F.slice("segments", 1, F.col("path_depth")),
    )
    candidates = (
        visits.select("*", F.posexplode("labels").alias("host_depth", "label"))
        .withColumn("path_depth", F.explode(F.sequence(F.lit(0), F.size("segments"))))
        .withColumns({"pattern": covering, "period": _date_bucket(F.col("day"))})
    )
    deciding = (
        candidates.join(by_period, ["pattern", "period"])
        .filter("valid_from <= day AND (valid_to IS NULL OR day < valid_to)")
        .groupBy(*visit)
        .agg(
            F.max_by(
                F.struct(*intervals.columns), F.struct("host_depth", "path_depth")
            ).alias("interval")
        )
    )
    judged = left_join_null_safe(
        captures, list(visit.values()), deciding.select(*visit, "interval.*")
    )
    return judged.withColumn("blocked", F.col("action").eqNullSafe("block"))


def _reversed_host_labels(url: Column) -> Column:
    """The labels of the host, from the top-level domain down."""
    return F.reverse(
        F.array_remove(
            F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
        )
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", F.reverse(labels)), segments)


def _date_bucket(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _PERIOD_DAYS)
