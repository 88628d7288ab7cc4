"""Exact nearest-neighbour searches that avoid all-pairs comparisons in dense areas.

Inputs have a ``site`` column and one row per site, so co-located stations count once. Space is
partitioned into cubic cells, and a site is compared directly only with the members of nearby *sparse*
cells. A *dense* cell is tested by its bounding box: it is pruned if it is out of range or enough
closer targets exist, and otherwise subdivided and checked again.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from tickgrid.functions.geo import (
    AXES,
    MARGIN_KM,
    cartesian_km,
    chord_km,
    distance_km,
    has_valid_coordinates,
    site,
)
from tickgrid.operators.ranking import top_n_per_group
from tickgrid.runtime import materialize

SPARSE_SITE_THRESHOLD = 64

_SPLITS_PER_AXIS = 4
_MAX_DEPTH = 12


def filter_valid_locations(stations: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``site`` for the stations with valid coordinates."""
    return stations.filter(has_valid_coordinates()).select(
        *keep_cols, site().alias("site")
    )


def find_nearest_candidates(
    origins: DataFrame,
    targets: DataFrame,
    radius_km: float,
    k: int,
    match_cols: Sequence[str] = (),
    sparse_threshold: int = SPARSE_SITE_THRESHOLD,
) -> DataFrame:
    """Return pairs (``site``, ``other``, ``km``) within the radius that include each origin's ``k`` nearest targets.

    Ties and some farther targets are included too, so the caller must rank the result. Origins are only
    paired with targets that have the same values in ``match_cols``, which are kept in the output.
    """
    return _NearestNeighbourSearch(radius_km, k, match_cols, sparse_threshold).run(
        origins, targets
    )


def find_nearest_stations(
    stations: DataFrame,
    radius_km: float,
    k: int,
    sparse_threshold: int = SPARSE_SITE_THRESHOLD,
) -> DataFrame:
    """Return each station's ``k`` nearest neighbours within the radius, ranked by ``distance_km``, then ``neighbour_id``."""
    locations = filter_valid_locations(stations, "short_id")
    sites = locations.select("site").distinct()

    # Keep k + 1 stations per site, because the origin station itself may be among them.
    site_stations = top_n_per_group(locations, ["site"], ["short_id"], k + 1).toDF(
        "neighbour_id", "other"
    )
    candidates = find_nearest_candidates(
        sites, sites, radius_km, k + 1, (), sparse_threshold
    ).join(site_stations, "other")
    top_candidates = top_n_per_group(
        candidates, ["site"], ["km", "neighbour_id"], k + 1
    )

    neighbours = locations.join(top_candidates, "site").filter(
        col("short_id") != col("neighbour_id")
    )
    nearest = top_n_per_group(neighbours, ["short_id"], ["km", "neighbour_id"], k)
    return nearest.select("short_id", "neighbour_id", col("km").alias("distance_km"))


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """Top-down search through nested grid cells. Level 0 cells are twice as wide as the radius."""

    radius_km: float
    count: int
    matching: Sequence[str]
    sparse_sites: int

    def run(self, origins: DataFrame, targets: DataFrame) -> DataFrame:
        """Pair each origin with the targets in its terminal cells that are within the radius."""
        depth = self._depth(targets)
        members = self._members(targets, depth)
        candidates = self._first_visits(origins)
        candidates = self._descend(candidates, members, depth) if depth else candidates

        km = distance_km(col("site"), col("other")).alias("km")
        pairs = candidates.join(
            members.select("cell", col("site").alias("other")), "cell"
        )
        return pairs.select("site", "other", km, *self.matching).filter(
            col("km") <= self.radius_km
        )

    def _depth(self, targets: DataFrame) -> int:
        """Return the first level with no dense cells, or ``_MAX_DEPTH + 1`` if every checked level has one."""
        for max_level in (0, _MAX_DEPTH):
            cell_counts = self._members(targets, max_level).groupBy("cell").count()
            max_dense_level = (
                cell_counts.filter(col("count") > self.sparse_sites)
                .agg(F.max("cell.level"))
                .first()[0]
            )
            if max_dense_level is None:
                return 0
        return max_dense_level + 1

    def _descend(
        self, candidates: DataFrame, members: DataFrame, depth: int
    ) -> DataFrame:
        """Subdivide dense candidate cells level by level and return the terminal origin-cell pairs."""
        lower_bounds = (F.min(axis).alias(f"low_{axis}") for axis in AXES)
        upper_bounds = (F.max(axis).alias(f"high_{axis}") for axis in AXES)
        cells = materialize(
            members.groupBy("parent", "cell").agg(
                F.count("*").alias("n"), *lower_bounds, *upper_bounds
            )
        )

        origin_cols = ["site", *AXES, *self.matching]
        terminal_dfs = []
        for level in range(depth + 1):
            distances = candidates.join(cells, "parent" if level else "cell").select(
                *origin_cols, "cell", "n", *_box_distances()
            )
            filtered_df = self._skip_outranked(
                distances.filter(col("nearest") - MARGIN_KM <= chord_km(self.radius_km))
            )
            is_terminal = (col("n") <= self.sparse_sites) | lit(level == depth)
            filtered_df = materialize(
                filtered_df.select(*origin_cols, "cell", is_terminal.alias("ends"))
            )
            terminal_dfs.append(filtered_df.filter("ends"))
            candidates = filtered_df.filter(~col("ends")).select(
                *origin_cols, col("cell").alias("parent")
            )
        return reduce(DataFrame.union, terminal_dfs)

    def _skip_outranked(self, candidates: DataFrame) -> DataFrame:
        """Prune cells that lie beyond the farthest corner of any cell containing at least ``count`` targets."""
        max_distance = when(col("n") >= self.count, col("farthest"))
        distance_bound = coalesce(
            F.min(max_distance).over(Window.partitionBy("site", *self.matching)),
            "nearest",
        )
        return candidates.withColumn("enough", distance_bound).filter(
            col("nearest") - MARGIN_KM <= col("enough")
        )

    def _members(self, targets: DataFrame, max_level: int) -> DataFrame:
        """Assign each target its ``cell`` and that cell's ``parent`` at every level from 0 to ``max_level``."""

        def cell_key(level: Column) -> Column:
            return self._cell(
                level,
                [
                    floor(self._in_cells(axis) * F.pow(_SPLITS_PER_AXIS, level))
                    for axis in AXES
                ],
            )

        exploded_df = _with_cartesian_coordinates(targets).withColumn(
            "level", explode(sequence(lit(0), lit(max_level)))
        )
        return exploded_df.withColumns(
            {"cell": cell_key(col("level")), "parent": cell_key(col("level") - 1)}
        )

    def _first_visits(self, origins: DataFrame) -> DataFrame:
        """Pair each origin with the eight level 0 cells that its radius can overlap."""
        candidates = _with_cartesian_coordinates(origins)
        for axis in AXES:
            lower_index = floor(self._in_cells(axis) - 0.5)
            candidates = candidates.withColumn(
                f"cell_{axis}", explode(array(lower_index, lower_index + 1))
            )
        return candidates.withColumn(
            "cell", self._cell(lit(0), [col(f"cell_{axis}") for axis in AXES])
        )

    def _in_cells(self, axis: str) -> Column:
        return col(axis) / (2 * (self.radius_km + MARGIN_KM))

    def _cell(self, level: Column, indexes: Sequence[Column]) -> Column:
        position = (index.alias(axis) for axis, index in zip(AXES, indexes))
        return struct(level.alias("level"), *position, *self.matching)


def _with_cartesian_coordinates(sites: DataFrame) -> DataFrame:
    return sites.withColumns(cartesian_km(col("site")))


def _box_distances() -> list[Column]:
    """Return the Euclidean distances from an origin to the ``nearest`` and ``farthest`` points of a cell's bounding box."""
    face_offsets = [
        (col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"))
        for axis in AXES
    ]
    return [
        sqrt(
            sum(F.pow(greatest(low, high, lit(0.0)), 2) for low, high in face_offsets)
        ).alias("nearest"),
        sqrt(sum(F.pow(least(low, high), 2) for low, high in face_offsets)).alias(
            "farthest"
        ),
    ]
