"""Grid-based spatial self-join for finding nearby locations without a cross join."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct

from shelfsignal.functions.geo import cartesian_km, haversine_distance

_AXES = ("x", "y", "z")


def find_pairs_within_distance(
    locations: DataFrame, id_col: str, max_km: float
) -> DataFrame:
    """Return location pairs at most ``max_km`` apart as structs ``a`` and ``b``, lower ID first.

    Locations need a unique ``id_col``, a ``latitude`` and a ``longitude``. They are bucketed into
    an Earth-centred 3D grid with cell size ``max_km``, and joined only within the same or adjacent
    cells. A chord is never longer than its arc, so no pair is missed, even at the poles or the
    date line.
    """
    if max_km <= 0:
        raise ValueError("the distance must be positive")
    coords = zip(_AXES, cartesian_km("latitude", "longitude"), strict=True)
    cells = locations.select(
        struct("*").alias("place"),
        *(floor(km / max_km).alias(axis) for axis, km in coords),
    )
    offsets = ", ".join(f"struct{offset}" for offset in product((-1, 0, 1), repeat=3))
    neighbours = cells.selectExpr(
        "*", f"inline(array({offsets})) AS (dx, dy, dz)"
    ).selectExpr("place AS a", *(f"{axis} + d{axis} AS {axis}" for axis in _AXES))
    distance = haversine_distance(
        "a.latitude", "a.longitude", "b.latitude", "b.longitude"
    )
    return (
        neighbours.join(cells.withColumnRenamed("place", "b"), list(_AXES))
        .filter(col("a")[id_col] < col("b")[id_col])
        .select("a", "b", distance.alias("distance_km"))
        .filter(col("distance_km") <= max_km)
    )
