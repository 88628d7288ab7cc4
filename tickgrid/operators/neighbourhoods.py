"""Radius search over a hierarchical spatial grid, comparing pairs of cells instead of pairs of sites.

A cell pair is pruned if it is out of range, accepted if it is entirely within range, and otherwise
subdivided and checked again. All sites in a cell share its result, so sites are compared pairwise
only where the radius boundary crosses two small cells. Inputs have a ``site`` column and one row per site.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
)

from tickgrid.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    MARGIN_KM,
    cartesian_km,
    chord_km,
    distance_km,
)
from tickgrid.runtime import materialize

# Two cells are compared site by site if the product of their sizes is at most this value squared.
SMALL_CELL_THRESHOLD = 14

_SPLITS_PER_AXIS = 2
_MAX_DEPTH = 24


class RadiusSearchResult(NamedTuple):
    """Result of a radius search. Each match is covered by exactly one row of ``pairs`` or ``blocks``."""

    pairs: DataFrame
    """A ``site``, an ``other`` site within the radius (possibly itself), and the latter's remaining columns."""
    blocks: DataFrame
    """A ``home`` cell and a different ``cell`` whose sites are all within the radius of every ``home`` site."""
    members: DataFrame
    """Each input row with its ``cell``, repeated once per grid level."""


def patch_id(position: Column, width_km: float) -> Column:
    """Return the ID of the patch (top-level grid cell) containing a site. Sites in a patch are under ``width_km`` apart."""
    side_km = _patch_side_km(width_km)
    patches_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / side_km) + 1
    if not 0 < patches_per_axis ** len(AXES) < 2**63:
        raise ValueError(f"patches of {width_km} km are too many to number")
    return reduce(
        lambda acc, km: acc * patches_per_axis + floor(km / side_km),
        cartesian_km(position).values(),
        lit(0),
    )


def find_within_radius(
    sites: DataFrame, radius_km: float, small_cell: int = SMALL_CELL_THRESHOLD
) -> RadiusSearchResult:
    """Find all sites within ``radius_km`` of each site, including the site itself."""
    grid = _SpatialGrid(sites, radius_km, small_cell)
    terminal_pairs, members = grid.descend(lambda pairs: pairs)
    blocks = terminal_pairs.filter("is_block").select("home", "cell")
    return RadiusSearchResult(
        grid.site_pairs(terminal_pairs.filter(~col("is_block")), members),
        blocks,
        members,
    )


def find_patch_links(
    sites: DataFrame, link_km: float, small_cell: int = SMALL_CELL_THRESHOLD
) -> DataFrame:
    """Return patch pairs ``a``, ``b`` that contain two sites at most ``link_km`` apart. May contain duplicates.

    Once a cell pair is entirely within range, its patches are linked and their remaining cell pairs are
    pruned. In dense areas this happens immediately, so the cost scales with area rather than site count.
    """

    def prune_linked_patches(pairs: DataFrame) -> DataFrame:
        ordered_pairs = pairs.filter(col("a") < col("b"))
        is_linked = bool_or("is_block").over(Window.partitionBy("a", "b"))
        return ordered_pairs.withColumn("is_settled", is_linked).filter(
            col("is_block") | ~col("is_settled")
        )

    grid = _SpatialGrid(sites, link_km, small_cell)
    terminal_pairs, members = grid.descend(prune_linked_patches)
    nearby_pairs = grid.site_pairs(terminal_pairs.filter(~col("is_block")), members)
    site_links = nearby_pairs.select(
        *(patch_id(col(col_name), link_km) for col_name in ("site", "other"))
    )
    return terminal_pairs.filter("is_block").select("a", "b").union(site_links)


class _SpatialGrid(NamedTuple):
    """Spatial index of sites in nested cubic cells. Level 0 cells are the patches."""

    sites: DataFrame
    radius_km: float
    small_cell: int

    def descend(
        self, prune_fn: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Traverse the grid and return the terminal cell pairs and the cell members at every visited level."""
        pairs = self._neighbours(self._boxes(0))
        terminal_dfs = []
        for level in range(_MAX_DEPTH + 1):
            candidates = materialize(prune_fn(self._measured(pairs, level)))
            terminal_dfs.append(candidates.filter("ends"))
            pairs = candidates.filter(~col("ends")).select("home", "cell")
            if pairs.isEmpty():
                break
            children = self._boxes(level + 1)
            pairs = pairs.join(children.toDF("home", "here"), "home").join(
                children.toDF("cell", "there"), "cell"
            )
        cells = array(*map(self._cell, range(len(terminal_dfs))))
        return reduce(DataFrame.union, terminal_dfs), self.sites.withColumn(
            "cell", explode(cells)
        )

    def site_pairs(self, cell_pairs: DataFrame, members: DataFrame) -> DataFrame:
        """Expand cell pairs into site pairs within the radius. The expansion happens after the last shuffle."""
        left_df = members.select("site", col("cell").alias("home"))
        right_df = members.withColumnRenamed("site", "other")
        pairs = (
            cell_pairs.select("home", "cell")
            .join(left_df, "home")
            .join(right_df, "cell")
        )
        return pairs.filter(
            distance_km(col("site"), col("other")) <= self.radius_km
        ).drop("home", "cell")

    def _cell(self, level: int) -> Column:
        scaled_coords = (
            (axis, km / _patch_side_km(self.radius_km))
            for axis, km in cartesian_km(col("site")).items()
        )
        indexes = (
            floor(coord * _SPLITS_PER_AXIS**level).alias(axis)
            for axis, coord in scaled_coords
        )
        return struct(lit(level).alias("level"), *indexes)

    def _boxes(self, level: int) -> DataFrame:
        """Return each cell's ``parent`` and a ``box`` struct of its key, patch ID, site count and bounding box."""
        position = cartesian_km(col("site"))
        lower_bounds = (F.min(km).alias(f"low_{axis}") for axis, km in position.items())
        upper_bounds = (
            F.max(km).alias(f"high_{axis}") for axis, km in position.items()
        )
        patch = F.min(patch_id(col("site"), self.radius_km)).alias("patch")
        cells = self.sites.withColumns(
            {"parent": self._cell(level - 1), "cell": self._cell(level)}
        )
        box = struct("cell", patch, count("*").alias("n"), *lower_bounds, *upper_bounds)
        return materialize(
            cells.groupBy("parent", "cell").agg(box.alias("box")).drop("cell")
        )

    def _neighbours(self, boxes: DataFrame) -> DataFrame:
        """Join each patch (``here``) to the patches (``there``) in the eight coarse buckets its radius can overlap."""
        bucket_width = 2 * (self.radius_km + _patch_side_km(self.radius_km))
        left_df, right_df = (
            boxes.select(col("box").alias(name)) for name in ("here", "there")
        )
        for axis in AXES:
            lower_index = floor(col(f"here.low_{axis}") / bucket_width - 0.5)
            left_df = left_df.withColumn(
                axis, explode(array(lower_index, lower_index + 1))
            )
            right_df = right_df.withColumn(
                axis, floor(col(f"there.low_{axis}") / bucket_width)
            )
        return left_df.join(right_df, list(AXES))

    def _measured(self, pairs: DataFrame, level: int) -> DataFrame:
        """Drop out-of-range box pairs and flag the rest as fully in range (``is_block``) and terminal (``ends``)."""
        left = col("here")
        right = col("there")
        max_chord_km = chord_km(self.radius_km)
        gaps = [
            [
                a[f"low_{axis}"] - b[f"high_{axis}"]
                for a, b in ((left, right), (right, left))
            ]
            for axis in AXES
        ]
        min_distance = sqrt(sum(F.pow(greatest(*gap, lit(0.0)), 2) for gap in gaps))
        max_distance = sqrt(sum(F.pow(least(*gap), 2) for gap in gaps))
        is_block = (max_distance + MARGIN_KM <= max_chord_km) & (
            left.cell != right.cell
        )
        is_terminal = (
            is_block
            | (left.n * right.n <= self.small_cell**2)
            | lit(level == _MAX_DEPTH)
        )
        columns = {
            "a": left.patch,
            "b": right.patch,
            "home": left.cell,
            "cell": right.cell,
        }
        candidates = pairs.filter(min_distance - MARGIN_KM <= max_chord_km).select(
            *columns.values(), is_block, is_terminal
        )
        return candidates.toDF(*columns, "is_block", "ends")


def _patch_side_km(width_km: float) -> float:
    return (chord_km(width_km) - MARGIN_KM) / math.sqrt(len(AXES))
