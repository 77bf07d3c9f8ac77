"""Exact radius searches that avoid all-pairs comparisons in dense areas.

Points are indexed in a hierarchical grid of cubic cells, each summarised by the bounding box of its points.
A box entirely inside a probe's radius is matched as a unit, and a box entirely outside is pruned. Only boxes
that cross the boundary are subdivided, so dense areas add work only along the edge of the search circle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    struct,
)

from streetgauge.functions.clock import floor_div
from streetgauge.functions.geo import AXES, chord_m
from streetgauge.plans.components import connected_components
from streetgauge.plans.joins import skew_join
from streetgauge.plans.staging import checkpoint

# Level 0 has the largest cells whose points are all within the radius of each other, and each further level
# divides the side length by four. At the last level a cell is a single position.
POINT_LEVEL = 10
# Boxes with at most this many positions are expanded directly to the point level.
SMALL_BOX_THRESHOLD = 32
# Side length, in level-0 cells, of the regions used as the join key between probes and nearby boxes.
_REGION = 8


def grid_cell(radius_m: float, level: int) -> Column:
    """Return the grid cell at ``level`` containing a row's ``x``, ``y`` and ``z``, sized for ``radius_m``."""
    index = (
        "{0}"
        if level == POINT_LEVEL
        else f"double(floor({{0}} / {_cell_side_length(radius_m)!r}D * {4**level}))"
    )
    return expr(
        f"struct({level} AS level, {', '.join(f'{index.format(axis)} AS {axis}' for axis in AXES)})"
    )


def bounding_box() -> list[Column]:
    """Return the per-axis min and max aggregates used by ``min_box_distance_m`` and ``max_box_distance_m``."""
    return [
        expr(f"{bound}({axis}) AS {bound}_{axis}")
        for axis in AXES
        for bound in ("min", "max")
    ]


def min_box_distance_m() -> Column:
    return _euclidean_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")


def max_box_distance_m() -> Column:
    return _euclidean_norm("greatest({0} - min_{0}, max_{0} - {0})")


def explode_neighbour_cells(df: DataFrame, radius: str, cell_size: str) -> DataFrame:
    """Explode each row into the grid cells (``cell_x``, ``cell_y``, ``cell_z``) that may lie within ``radius``."""
    for axis in AXES:
        cell_range = f"sequence(floor(({axis} - {radius}) / {cell_size}), floor(({axis} + {radius}) / {cell_size}))"
        df = df.withColumn(f"cell_{axis}", explode(expr(cell_range)))
    return df


def find_boxes_in_radius(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    prune: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> dict[int, DataFrame]:
    """Return non-overlapping boxes that cover each probe's matching sites, keyed by grid level.

    Both inputs have ``lane``, ``x``, ``y`` and ``z``. Sites are unique on these and also have ``site_id`` and
    ``since``; probes have ``until``. A probe matches sites with the same ``lane`` that are within ``radius_m``
    and have ``since <= until``. Each output row is a probe with a grid cell (``cube``) and the lowest ``site_id``
    in it. All sites in that cell are within ``radius_m``, and at least one satisfies the time condition.

    ``prune`` receives a level's partially and fully covered rows, and returns the partial ones left to refine.
    """
    chord = chord_m(radius_m)

    def build_boxes(level: int, *parent_cols: Column) -> DataFrame:
        return sites.groupBy(
            "lane", *parent_cols, grid_cell(radius_m, level).alias("cube")
        ).agg(
            count("*").alias("sites"),
            F.min("site_id").alias("site_id"),
            F.min("since").alias("since"),
            *bounding_box(),
        )

    regions = {f"cell_{axis}": floor(col(f"cube.{axis}") / _REGION) for axis in AXES}
    exploded = explode_neighbour_cells(
        probes, f"{chord * 1.000001!r}D", f"{_REGION * _cell_side_length(radius_m)!r}D"
    )
    pairs = skew_join(exploded, build_boxes(0).withColumns(regions), ["lane", *regions])

    covered, level = {}, 0
    while True:
        pairs = pairs.filter(
            (min_box_distance_m() <= chord) & (col("since") <= col("until"))
        ).select(
            *probes.columns,
            "cube",
            "site_id",
            "sites",
            (max_box_distance_m() > chord).alias("straddles"),
        )
        pairs = pairs if level == POINT_LEVEL else checkpoint(pairs)
        covered[level] = pairs.filter("NOT straddles").drop("sites", "straddles")
        if level == POINT_LEVEL:
            return covered
        boundary_pairs = pairs.filter("straddles")
        max_sites = boundary_pairs.agg(F.max("sites")).first()[0]
        if max_sites is None:
            return covered
        if prune:
            boundary_pairs = prune(boundary_pairs, covered[level])
        next_level = POINT_LEVEL if max_sites <= SMALL_BOX_THRESHOLD else level + 1
        parents = boundary_pairs.select(*probes.columns, col("cube").alias("parent"))
        pairs = skew_join(
            parents,
            build_boxes(next_level, grid_cell(radius_m, level).alias("parent")),
            ["lane", "parent"],
        )
        level = next_level


def cluster_points(points: DataFrame, radius_m: float, max_gap: int = 1) -> DataFrame:
    """Cluster points in space and time, adding a ``group`` label shared by all transitively linked points.

    Points have a unique ``point_id``, ``x``, ``y``, ``z``, an integer time ``at`` and a ``scope``. Two points in
    the same scope are linked if they are at most ``radius_m`` apart and their times differ by at most ``max_gap``.

    Points that share a level-0 cell and a time slot are all linked, so each such set collapses to one graph
    node, whose degree is bounded regardless of point density.
    """
    slot = floor_div(col("at"), max_gap)
    indexed = checkpoint(points).withColumns(
        {"lane": struct("scope", slot.alias("slot")), "home": grid_cell(radius_m, 0)}
    )
    sites = indexed.groupBy("lane", "home", *AXES).agg(
        F.min("point_id").alias("point_id"),
        F.min("at").alias("since"),
        (F.max("at") + max_gap).alias("until"),
    )
    nodes = sites.groupBy("lane", "home").agg(F.min("point_id").alias("node"))
    sites = checkpoint(
        skew_join(sites, nodes, ["lane", "home"]).drop("home", "point_id")
    )

    def drop_linked_pairs(boundary_pairs: DataFrame, covered: DataFrame) -> DataFrame:
        links = covered.select("node", "site_id").distinct()
        return skew_join(boundary_pairs, links, ["node", "site_id"], "left_anti")

    next_slot_key = col("lane").withField("slot", col("lane.slot") + 1)
    probes = sites.select(
        "node", *AXES, "until", explode(array("lane", next_slot_key)).alias("lane")
    )
    covered = find_boxes_in_radius(
        probes, sites.withColumnRenamed("node", "site_id"), radius_m, drop_linked_pairs
    )
    edges = reduce(DataFrame.union, covered.values()).select(
        col("node").alias("a"), col("site_id").alias("b")
    )

    labelled = sites.join(connected_components(edges), "node", "left")
    labels = labelled.select(
        "lane", *AXES, coalesce("component", "node").alias("group")
    )
    return indexed.join(labels, ["lane", *AXES]).select(*points.columns, "group")


def _cell_side_length(radius_m: float) -> float:
    return 0.999999 * chord_m(radius_m) / math.sqrt(3)


def _euclidean_norm(axis_template: str) -> Column:
    squares = [f"pow({axis_template.format(axis)}, 2)" for axis in AXES]
    return expr(f"sqrt({' + '.join(squares)})")
