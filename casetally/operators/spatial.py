"""Exact single-linkage clustering of geographic points, without comparing all pairs.

Space is divided into a grid of cubic cells whose diagonal equals the distance threshold, so all points in a cell
are connected however many there are. It remains to find which neighbouring cells are linked and compute their
connected components. The Earth's surface bounds the number of cells, at under three million for a 30 km
threshold. Using 3D coordinates avoids special cases at the poles and the date line.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casetally.operators.combining import union_all
from casetally.storage.workspace import materialize

EARTH_RADIUS_KM = 6371.0

# Two boxes are compared point by point only if that takes at most this many comparisons.
MAX_COMPARISONS = 1024

_AXIS_COLUMNS = ("x", "y", "z")
# Coordinates are in units of the cell side length, so the distance threshold equals a cell's diagonal.
_MAX_DISTANCE_SQUARED = 3.0
# A cell id packs its three coordinates, offset to be positive, into this many bits each.
_BITS_PER_AXIS = 20
# Padding cells around the globe, so that neighbour lookups stay within the grid.
_GRID_MARGIN = 3
# The threshold spans at most two cells per axis. Pairs are symmetric, so only positive offsets are needed.
_NEIGHBOUR_OFFSETS = [
    offset
    for x, y, z in product(range(-2, 3), repeat=3)
    if (offset := (x << 2 * _BITS_PER_AXIS) + (y << _BITS_PER_AXIS) + z) > 0
]
# Cells are merged within regions that grow 2 ** _REGION_BITS times wider at each level.
_REGION_BITS = 7
# At this subdivision depth boxes reach the limit of double precision, and are compared regardless of point count.
_MAX_HALVINGS = 40


def cluster_points(
    points: DataFrame,
    group_col: str,
    id_col: str,
    max_distance_km: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add ``area``, a cluster id shared by the points of a group that are directly or transitively linked.

    Points need a ``latitude``, a ``longitude`` and an ``id_col`` that is unique within their ``group_col``. Two
    points are linked if their great-circle distance is at most ``max_distance_km``.
    """
    radius = math.sqrt(_MAX_DISTANCE_SQUARED) / (
        2 * math.sin(max_distance_km / (2 * EARTH_RADIUS_KM))
    )
    grid_bits = math.ceil(2 * radius + 2 * _GRID_MARGIN).bit_length()
    if radius < 0 or grid_bits > _BITS_PER_AXIS:
        raise ValueError(f"A step of {max_distance_km} km is too short for the grid")
    grid_points = materialize(_assign_grid_cells(points, radius))
    links = _find_connected_cells(grid_points, group_col, id_col, max_comparisons)

    # Each level merges the connected cells within every region, and passes only cross-region links to the next.
    labelled_df = grid_points.select(*points.columns, F.col("cell").alias("area"))
    for region_bits in range(_REGION_BITS, grid_bits + _REGION_BITS, _REGION_BITS):
        is_same_region = _region_id("a", region_bits) == _region_id("b", region_bits)
        links_by_region = (
            links.filter(is_same_region)
            .withColumn("region", _region_id("a", region_bits))
            .groupBy(group_col, "region")
        )
        roots = materialize(
            links_by_region.applyInArrow(_resolve_component_roots, links.schema)
        )
        labelled_df = _relabel_with_roots(labelled_df, "area", roots, group_col)
        links = _relabel_with_roots(
            _relabel_with_roots(links.filter(~is_same_region), "a", roots, group_col),
            "b",
            roots,
            group_col,
        ).distinct()
    return labelled_df


def _assign_grid_cells(points: DataFrame, radius: float) -> DataFrame:
    """Add Cartesian ``x``, ``y`` and ``z`` and the ``cell`` id. ``radius`` is the globe's radius in cell sides."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    coordinates = {
        "x": radius * F.cos(latitude) * F.cos(longitude),
        "y": radius * F.cos(latitude) * F.sin(longitude),
        "z": radius * F.sin(latitude),
    }
    offset = math.floor(radius) + _GRID_MARGIN
    cell_id = sum(
        F.shiftleft(F.floor(axis) + offset, _BITS_PER_AXIS * i)
        for i, axis in enumerate(_AXIS_COLUMNS)
    )
    return points.withColumns(coordinates).withColumn("cell", cell_id)


def _squared_distance(point_a: Column, point_b: Column) -> Column:
    deltas = [point_a[axis] - point_b[axis] for axis in _AXIS_COLUMNS]
    return sum(delta * delta for delta in deltas)


def _box_index(depth: int) -> Column:
    return F.array(*[F.floor(F.col(axis) * 2.0**depth) for axis in _AXIS_COLUMNS])


def _summarize_boxes(
    grid_points: DataFrame, group_col: str, id_col: str, depth: int
) -> DataFrame:
    """Return the point count, bounds and a sample point of each non-empty box (a cell halved ``depth`` times)."""
    summary = F.struct(
        "cell",
        "box",
        F.count("*").cast("double").alias("size"),
        F.struct(*[F.min(axis).alias(axis) for axis in _AXIS_COLUMNS]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in _AXIS_COLUMNS]).alias("high"),
        F.struct(*[F.min_by(axis, id_col).alias(axis) for axis in _AXIS_COLUMNS]).alias(
            "sample"
        ),
    )
    indexed_df = grid_points.withColumns(
        {"box": _box_index(depth), "parent": _box_index(depth - 1)}
    )
    return indexed_df.groupBy(group_col, "cell", "parent", "box").agg(
        summary.alias("description")
    )


def _candidate_cell_pairs(
    grid_points: DataFrame, group_col: str, id_col: str
) -> DataFrame:
    """Return the summaries ``a`` and ``b`` of non-empty cell pairs that may be within the distance threshold."""
    cells = _summarize_boxes(grid_points, group_col, id_col, 0).select(
        group_col, "cell", "description"
    )
    # Most neighbouring cells are empty, so shuffle only the ids and attach the summaries to the matches.
    return (
        cells.select(
            group_col, "cell", F.explode(F.lit(_NEIGHBOUR_OFFSETS)).alias("offset")
        )
        .withColumn("nearby", F.col("cell") + F.col("offset"))
        .join(
            cells.toDF(group_col, "nearby", "b").hint("shuffle_hash"),
            [group_col, "nearby"],
        )
        .join(cells.toDF(group_col, "cell", "a"), [group_col, "cell"])
    )


def _classify_box_pair(max_comparisons: float) -> Column:
    """Classify boxes ``a`` and ``b`` as ``linked``, ``apart``, ``small`` (compare points) or ``crowded`` (split)."""
    a, b = F.col("a"), F.col("b")
    gaps = [
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in _AXIS_COLUMNS
    ]
    return (
        F.when(
            _squared_distance(a["sample"], b["sample"]) <= _MAX_DISTANCE_SQUARED,
            "linked",
        )
        .when(sum(gap * gap for gap in gaps) > _MAX_DISTANCE_SQUARED, "apart")
        .when(a["size"] * b["size"] <= max_comparisons, "small")
        .otherwise("crowded")
    )


def _find_connected_cells(
    grid_points: DataFrame, group_col: str, id_col: str, max_comparisons: int
) -> DataFrame:
    """Return the pairs of cells ``a`` and ``b`` that have points within the distance threshold of each other.

    A pair of boxes is resolved if their bounds are too far apart or their sample points are close enough. Of the
    remaining pairs, small ones are compared point by point, and dense ones are subdivided and reclassified.
    """
    a = F.col("a")
    b = F.col("b")
    verdict = F.col("verdict")
    cell_columns = {"cell_a": a["cell"], "cell_b": b["cell"]}

    def select_cell_ids(pairs: DataFrame) -> DataFrame:
        return pairs.withColumns(cell_columns).select(group_col, *cell_columns)

    pairs, links = _candidate_cell_pairs(grid_points, group_col, id_col), []
    for depth in range(_MAX_HALVINGS + 1):
        comparison_limit = max_comparisons if depth < _MAX_HALVINGS else math.inf
        classified_pairs = materialize(
            pairs.select(
                group_col, a, b, _classify_box_pair(comparison_limit).alias("verdict")
            )
        )
        points = grid_points.select(
            group_col,
            _box_index(depth).alias("parent"),
            F.struct("cell", *_AXIS_COLUMNS).alias("description"),
        )
        point_pairs = _expand_box_pairs(
            classified_pairs.filter(verdict == "small"), points, group_col
        )
        close_pairs = point_pairs.filter(
            _squared_distance(a, b) <= _MAX_DISTANCE_SQUARED
        )
        new_links = materialize(
            union_all(
                select_cell_ids(classified_pairs.filter(verdict == "linked")),
                select_cell_ids(close_pairs),
            ).distinct()
        )
        links.append(new_links.toDF(group_col, "a", "b"))

        dense_pairs = classified_pairs.filter(verdict == "crowded")
        if dense_pairs.isEmpty():
            break
        unresolved_pairs = dense_pairs.withColumns(cell_columns).join(
            new_links, [group_col, *cell_columns], "left_anti"
        )
        pairs = _expand_box_pairs(
            unresolved_pairs,
            _summarize_boxes(grid_points, group_col, id_col, depth + 1),
            group_col,
        )
    return union_all(*links)


def _expand_box_pairs(
    pairs: DataFrame, children: DataFrame, group_col: str
) -> DataFrame:
    """Expand each pair of boxes into all pairs of their children (points or sub-boxes), joined on ``parent``."""
    for side, other_side in ("ab", "ba"):
        side_children = children.select(
            group_col, "parent", F.col("description").alias(side)
        )
        pairs = pairs.select(
            group_col, F.col(side)["box"].alias("parent"), other_side
        ).join(side_children, [group_col, "parent"])
    return pairs


def _region_id(cell_col: str, region_bits: int) -> Column:
    """Return the cell id with the low ``region_bits`` bits of each coordinate masked out."""
    axis_mask = (2**_BITS_PER_AXIS - 1) >> region_bits << region_bits
    return F.col(cell_col).bitwiseAND(
        sum(axis_mask << _BITS_PER_AXIS * i for i in range(len(_AXIS_COLUMNS)))
    )


def _resolve_component_roots(links: pa.Table) -> pa.Table:
    """Map each cell ``a`` of one region to ``b``, the smallest cell id in its connected component in that region."""
    cells, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(cells))
    # Union-find: while a link's endpoints have different roots, attach the larger to the smaller and compress paths.
    while np.ptp(endpoint_roots := root[endpoints.reshape(2, -1)], axis=0).any():
        np.minimum.at(root, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    group_col = links.column_names[0]
    return pa.table(
        {
            group_col: pa.repeat(links[group_col][0], len(cells)),
            "a": cells,
            "b": cells[root],
        }
    )


def _relabel_with_roots(
    df: DataFrame, column: str, roots: DataFrame, group_col: str
) -> DataFrame:
    joined_df = df.join(
        roots.toDF(group_col, column, "root"), [group_col, column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("root", column)).select(*df.columns)
