"""Aircraft that come close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.flights import EARTH_RADIUS_KM, great_circle_km
from feedlens.sources import read_table

FIVE_NAUTICAL_MILES_KM = 9.26


def encounters(polls: DataFrame, within_km: float = FIVE_NAUTICAL_MILES_KM) -> DataFrame:
    """Pairs of airborne aircraft at most ``within_km`` apart in the same poll, at their closest.

    Positions are points in space, sorted into cubes four times as wide as the distance. A straight
    line is never longer than the way over ground, so an aircraft need only meet those in the cubes
    that its surroundings touch. This holds at the poles and across the 180th meridian alike.
    """
    airborne = F.filter("states", lambda s: s["icao24"].isNotNull() & ~F.coalesce(s["on_ground"], F.lit(False)) & (F.abs(s["latitude"]) < float("inf")) & (F.abs(s["longitude"]) < float("inf")))
    seen = F.array_distinct(F.transform(airborne, lambda s: F.struct(s["icao24"].alias("icao24"), s["latitude"].alias("lat"), s["longitude"].alias("lon"), s["baro_altitude"].alias("altitude"))))
    lat, lon = F.radians("lat"), F.radians("lon")
    space = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = polls.select("poll_id", "polled_at", F.inline(seen)).withColumns({c: v * EARTH_RADIUS_KM for c, v in space.items()})
    reach, width = within_km + 0.001, 4 * within_km
    near = points
    for c in space:
        cells = F.sequence(*(F.floor((F.col(c) + side) / width) for side in (-reach, reach)))
        near = near.withColumn(f"cell_{c}", F.explode(cells))
    own = points.withColumns({f"cell_{c}": F.floor(F.col(c) / width) for c in space})
    same = F.col("a.poll_id") == F.col("b.poll_id")
    for c in space:
        same &= F.col(f"a.cell_{c}") == F.col(f"b.cell_{c}")
    distance = great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    pairs = own.alias("a").join(near.alias("b"), same & (F.col("a.icao24") < F.col("b.icao24")) & (distance <= within_km))
    pairs = pairs.select("a.poll_id", "a.polled_at", F.col("a.icao24").alias("icao24_a"), F.col("b.icao24").alias("icao24_b"), distance.alias("distance_km"), F.abs(F.col("a.altitude") - F.col("b.altitude")).alias("altitude_gap_m"))
    closest = F.min_by(F.struct("polled_at", "distance_km", "altitude_gap_m"), "distance_km").alias("closest")
    found = pairs.groupBy("poll_id", "icao24_a", "icao24_b").agg(closest)
    return found.select("poll_id", "closest.polled_at", "icao24_a", "icao24_b", "closest.distance_km", "closest.altitude_gap_m")


def close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of airborne aircraft that a poll shows within five nautical miles of each other."""
    return encounters(read_table(spark, data_dir, "flight_polls"))
