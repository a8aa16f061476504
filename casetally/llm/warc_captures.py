"""Assemble WARC records into one nested row per capture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.llm.frames import checkpoint
from casetally.operators.evaluation import broadcast_if_small

# Record types that contain the result of a fetch.
_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
# Links point from the higher rank (child) to the lower rank (parent), regardless of which record declares them.
_ANSWER, _REQUEST, _METADATA = range(3)


def assemble_captures(records: DataFrame, part_records: int = 1000) -> DataFrame:
    """Join request, response and metadata records on their ``WARC-Concurrent-To`` identifiers.

    Linked records may be in different archives, and either one may declare the link. A request or metadata record is
    assigned to its linked response, or to the one with the smallest id if there are several. Metadata linked only to
    a request joins that request's capture. Unmatched records form captures without a response, which keeps failed
    fetches visible. Records are deduplicated by id, a missing id is derived from the archive and position, and other
    record types are skipped.

    Args:
        records: The result of :func:`casetally.llm.warc_files.read_records`. Persist it, as it is read several times.
        part_records: A capture with more linked records than this is split into rows of about this many records, so
            it need not fit in one task. The rows differ in ``part``. Part 0, usually the only one, has the response.

    Returns:
        ``capture_id``, ``part``, ``target_uri``, ``date``, the ``response`` struct, and the ``requests`` and
        ``metadata`` arrays.
    """
    fallback_id = F.concat_ws("#", "archive", "position")
    records = records.withColumn("record_id", F.coalesce("record_id", fallback_id))
    records = records.filter(
        F.col("record_type").isin(*_RESPONSE_RECORD_TYPES, "request", "metadata")
    )
    members = checkpoint(_assign_capture_ids(records))
    part_counts = members.groupBy("capture_id").agg(
        F.ceil(F.count("*") / part_records).alias("parts")
    )
    oversized = broadcast_if_small(checkpoint(part_counts.filter("parts > 1")))
    salted = members.join(oversized, "capture_id", "left").withColumn(
        "part", F.pmod(F.xxhash64("member"), "parts")
    )

    def record_if_type(*types: str) -> Column:
        return F.when(F.col("record.record_type").isin(*types), F.col("record"))

    captures = (
        records.select("record_id", F.struct("*").alias("record"))
        .groupBy("record_id")
        .agg(
            F.min_by("record", F.struct("record.archive", "record.position")).alias(
                "record"
            )
        )
        .join(
            salted,
            (F.col("record_id") == F.col("member"))
            & F.isnull(record_if_type(*_RESPONSE_RECORD_TYPES)),
            "left",
        )
        .groupBy(
            F.coalesce("capture_id", "record_id").alias("capture_id"),
            F.zeroifnull("part").alias("part"),
        )
        .agg(
            F.any_value(record_if_type(*_RESPONSE_RECORD_TYPES), True).alias(
                "response"
            ),
            _collect_in_archive_order(record_if_type("request")).alias("requests"),
            _collect_in_archive_order(record_if_type("metadata")).alias("metadata"),
        )
    )
    primary_record = F.coalesce("response", F.get("requests", 0), F.get("metadata", 0))
    shared_cols = [primary_record[name].alias(name) for name in ("target_uri", "date")]
    return captures.select(
        "capture_id", "part", *shared_cols, "response", "requests", "metadata"
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``, a struct of the capture that a revisit refers to, or null if there is none."""
    originals = captures.filter(F.col("response.record_type") != "revisit").select(
        F.struct("*").alias("original")
    )
    # Replace null join keys with distinct values that never match, to avoid skewing them all into one task.
    join_key = F.coalesce("response.refers_to", F.concat(F.lit(" "), "capture_id"))
    return captures.drop("original").join(
        originals, join_key == F.col("original.capture_id"), "left"
    )


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """Return the ``capture_id`` of each ``member``: a request or metadata record linked to a parent record."""
    record_type = F.col("record_type")
    rank = (
        F.when(record_type == "metadata", _METADATA)
        .when(record_type == "request", _REQUEST)
        .otherwise(_ANSWER)
    )
    references = records.select(
        "record_id", rank.alias("rank"), F.explode("concurrent_to").alias("other")
    )
    targets = records.groupBy(F.col("record_id").alias("other")).agg(
        F.min(rank).alias("other_rank")
    )
    is_child = F.col("rank") > F.col("other_rank")
    links = checkpoint(
        references.join(targets.hint("shuffle_hash"), "other")
        .filter("rank != other_rank")
        .select(
            F.when(is_child, F.col("record_id"))
            .otherwise(F.col("other"))
            .alias("member"),
            F.when(is_child, F.col("other"))
            .otherwise(F.col("record_id"))
            .alias("leader"),
            (F.least("rank", "other_rank") == _REQUEST).alias("to_request"),
        )
    )
    direct = (
        links.filter("NOT to_request")
        .groupBy("member")
        .agg(F.min("leader").alias("capture_id"))
    )
    if links.filter("to_request").isEmpty():
        return direct
    indirect = (
        links.filter("to_request")
        .join(direct.toDF("leader", "answer"), "leader", "left")
        .groupBy("member")
        .agg(F.min(F.coalesce("answer", "leader")).alias("capture_id"))
    )
    return direct.union(indirect.join(direct, "member", "left_anti"))


def _collect_in_archive_order(record: Column) -> Column:
    def compare(left: Column, right: Column) -> Column:
        sort_keys = [
            F.struct(rec["archive"].alias("archive"), rec["position"].alias("at"))
            for rec in (left, right)
        ]
        return (
            F.when(sort_keys[0] < sort_keys[1], -1)
            .when(sort_keys[0] > sort_keys[1], 1)
            .otherwise(0)
        )

    return F.array_sort(F.collect_list(record), compare)
