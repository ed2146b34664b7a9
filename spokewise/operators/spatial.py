"""Radius and nearest-neighbour spatial joins that work anywhere on Earth.

Inputs have ``lat`` and ``lng`` columns; invalid coordinates match nothing. The join key is a cubic cell in a
3D Cartesian grid, which needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, shiftright, struct

from spokewise.functions.geo import cartesian_km, haversine_km, is_valid_coordinate
from spokewise.plans.joins import join_many
from spokewise.plans.staging import stage

_CELL_COLUMNS = ("_cell_x", "_cell_y", "_cell_z")
_PARENT_CELL_COLUMNS = ("_parent_x", "_parent_y", "_parent_z")

# Nearest-neighbour search subdivides cells with more places than this, down to a side of one micrometre.
_DENSE_CELL_THRESHOLD = 64
_MIN_CELL_SIDE_KM = 1e-9
# Upper bound, in side lengths, on the distance between two places in a cell, even along the surface.
_SIDES_ACROSS = 3


def _cell_side_km(radius_km: float) -> float:
    """Return a side length just over twice the radius, so each point only probes two cells per axis."""
    if radius_km < 0:
        raise ValueError("radius_km must not be negative")
    return 2 * radius_km + 1e-6


def grid_cell(side_km: float, offsets: Sequence[float] = (0, 0, 0)) -> Column:
    """Return the cell containing a row's coordinates. ``offsets`` shift the grid by fractions of a side length."""
    axes = zip("xyz", cartesian_km("lat", "lng"), offsets)
    return struct(
        *(floor(axis / side_km + offset).alias(name) for name, axis, offset in axes)
    )


def _filter_valid_coordinates(df: DataFrame) -> DataFrame:
    return df.where(is_valid_coordinate("lat", "lng"))


def _index_places(places: DataFrame, side_km: float) -> DataFrame:
    """Prefix the input columns with ``place_`` and add each place's grid cell."""
    return places.select(
        *(col(name).alias(f"place_{name}") for name in places.columns),
        *(
            floor(axis / side_km).alias(cell)
            for cell, axis in zip(_CELL_COLUMNS, cartesian_km("lat", "lng"))
        ),
    )


def _build_probes(points: DataFrame, side_km: float) -> DataFrame:
    """Explode each point into the eight cells within half a side length of it."""
    min_cell = {
        cell: floor(axis / side_km - 0.5)
        for cell, axis in zip(_CELL_COLUMNS, cartesian_km("lat", "lng"))
    }
    probes = points.withColumns(min_cell)
    for cell in _CELL_COLUMNS:
        probes = probes.withColumn(cell, explode(array(col(cell), col(cell) + 1)))
    return probes


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "distance_km", haversine_km("lat", "lng", "place_lat", "place_lng")
    )


def _join_within_radius(
    probes: DataFrame,
    indexed_places: DataFrame,
    radius_km: float,
    join_keys: Sequence[str] = (),
) -> DataFrame:
    return _with_distance(
        join_many(probes, indexed_places, [*join_keys, *_CELL_COLUMNS]).drop(
            *_CELL_COLUMNS
        )
    ).where(col("distance_km") <= radius_km)


def within_radius(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Join each point to every place at most ``radius_km`` away, adding ``place_*`` columns and ``distance_km``."""
    side_km = _cell_side_km(radius_km)
    return _join_within_radius(
        _build_probes(_filter_valid_coordinates(points), side_km),
        _index_places(_filter_valid_coordinates(places), side_km),
        radius_km,
    )


def within_radius_by_key(
    points: DataFrame, places: DataFrame, radius_km: float, join_keys: Sequence[str]
) -> DataFrame:
    """Join as in ``within_radius``, also matching on ``join_keys``. Finite out-of-range coordinates wrap around."""
    side_km = _cell_side_km(radius_km)
    indexed_places = _index_places(places, side_km).withColumnsRenamed(
        {f"place_{name}": name for name in join_keys}
    )
    return _join_within_radius(
        _build_probes(points, side_km), indexed_places, radius_km, join_keys
    )


def _refine_probes(
    probes: DataFrame, indexed_places: DataFrame, side_km: float
) -> DataFrame:
    """Refine each probe to the quarter-width cells of ``indexed_places`` that could contain its nearest place.

    Each cell has one representative place. A cell is pruned if the distance to its representative exceeds the
    best distance by more than the cell's diameter, since none of its places can then be the nearest.
    """
    parent_cells = {
        parent: shiftright(cell, 2)
        for parent, cell in zip(_PARENT_CELL_COLUMNS, _CELL_COLUMNS)
    }
    representatives = (
        indexed_places.groupBy(*_CELL_COLUMNS)
        .agg(F.min(struct("place_lat", "place_lng")).alias("one"))
        .select(*_CELL_COLUMNS, "one.*")
    )
    pairs = join_many(
        probes.withColumnsRenamed(dict(zip(_CELL_COLUMNS, _PARENT_CELL_COLUMNS))),
        representatives.withColumns(parent_cells),
        _PARENT_CELL_COLUMNS,
    )
    excess_km = col("distance_km") - F.min("distance_km").over(
        Window.partitionBy("lat", "lng")
    )
    candidates = (
        _with_distance(pairs)
        .withColumn("lag_km", excess_km)
        .where(col("lag_km") <= _SIDES_ACROSS * side_km)
    )
    return stage(candidates.select("lat", "lng", *_CELL_COLUMNS)).frame


def nearest_within(points: DataFrame, places: DataFrame, radius_km: float) -> DataFrame:
    """Return the ``id`` and ``distance_km`` of the nearest place within the radius for each distinct point location.

    Ties are broken by the smaller id. Coordinates are deduplicated before matching, and dense cells are
    subdivided iteratively to avoid comparing a point with every place in a cluster.
    """
    unique_places = (
        _filter_valid_coordinates(places)
        .groupBy("lat", "lng")
        .agg(F.min("id").alias("id"))
    )
    side_km = _cell_side_km(radius_km)
    probes = _build_probes(
        _filter_valid_coordinates(points).select("lat", "lng").distinct(), side_km
    )
    indexed_places = _index_places(unique_places, side_km)
    while (
        side_km > _MIN_CELL_SIDE_KM
        and not indexed_places.groupBy(*_CELL_COLUMNS)
        .count()
        .where(col("count") > _DENSE_CELL_THRESHOLD)
        .isEmpty()
    ):
        side_km /= 4
        indexed_places = _index_places(unique_places, side_km)
        probes = _refine_probes(probes, indexed_places, side_km)
    nearest = F.min(struct("distance_km", col("place_id").alias("id"))).alias("nearest")
    return (
        _join_within_radius(probes, indexed_places, radius_km)
        .groupBy("lat", "lng")
        .agg(nearest)
        .select("lat", "lng", "nearest.*")
    )
