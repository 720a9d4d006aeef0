"""Flight telemetry jobs: poll flattening, the bounding-box feed, parsing of the flight text stream,
counts by country and climb state, distinct aircraft, latest states, tracks, transitions and speeds.

Polls hold one element per aircraft seen; flattening them is a generator (``inline``) inside the
scan's projection, so no job shuffles a poll. Counts are observations, not aircraft, unless a job
says distinct: every poll resends every aircraft in view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas, storage
from feedlens.functions import records
from feedlens.operators import counts, tables, windows
from feedlens.sources import read_table

# The fixed bounding box of the flight feed (latitude and longitude, degrees, edges included).
BBOX = {"lat_min": 36.173357, "lat_max": 44.024422, "lon_min": -10.137019, "lon_max": 1.736138}

FLIGHT_FIELDS = ["callsign", "country", "longitude", "latitude", "velocity", "vertical_rate"]
DOUBLE_FIELDS = FLIGHT_FIELDS[2:]


def elements(polls: DataFrame) -> DataFrame:
    """One row per aircraft element of every poll; null and empty lists give no rows."""
    return polls.select("poll_id", "polled_at", F.inline("states")).withColumnRenamed(
        "origin_country", "country"
    )


def load_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return elements(read_table(spark, data_dir, "flight_polls"))


def flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_elements(spark, data_dir).select(
        "poll_id",
        "polled_at",
        "icao24",
        "callsign",
        "country",
        "longitude",
        "latitude",
        "velocity",
        "vertical_rate",
        "on_ground",
    )


def within_bbox(df: DataFrame, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> DataFrame:
    """Rows whose position lies in the box, edges included; null positions are dropped."""
    return df.where(
        F.col("latitude").between(F.lit(lat_min), F.lit(lat_max))
        & F.col("longitude").between(F.lit(lon_min), F.lit(lon_max))
    )


def feed_lines(el: DataFrame, bbox: dict = BBOX) -> DataFrame:
    """Flight JSON lines (null fields kept) for the elements inside the box."""
    kept = within_bbox(el, **bbox)
    return kept.select(
        "poll_id", "icao24", records.to_json_lines(F.struct(*FLIGHT_FIELDS), DOUBLE_FIELDS).alias("value")
    )


def flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounding-box feed as JSON lines, also written to a folder of text files.

    ``folders.count_flights`` reads such a folder as a stream, ``parse_flights`` any table of its lines.
    """
    lines = feed_lines(load_elements(spark, data_dir))
    write_feed(lines, storage.fresh_dir(spark, "flight-feed"))
    return lines


def write_feed(lines: DataFrame, path: str) -> None:
    lines.select("value").write.text(path)


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_lines")


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir).select("line_id", "value")


def parse_flights(lines: DataFrame) -> DataFrame:
    """Typed flight records: a line that is not a JSON object gives a row of nulls."""
    others = [c for c in lines.columns if c != "value"]
    return lines.select(*others, F.inline(F.array(records.parse_flight(F.col("value")))))


def parsed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parse_flights(load_lines(spark, data_dir).select("line_id", "value"))
    return p.select("line_id", *[f.name for f in schemas.FLIGHT.fields])


def flights_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parse_flights(load_lines(spark, data_dir).select("value"))
    return counts.count_by(p, "country")


def state_counts(flights: DataFrame, keep_null: bool = False) -> DataFrame:
    s = records.vertical_state(F.col("vertical_rate"), keep_null).alias("state")
    return counts.count_by(flights.select(s), "state")


def flights_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_counts(parse_flights(load_lines(spark, data_dir).select("value")))


def aircraft_counts(el: DataFrame) -> DataFrame:
    """Distinct aircraft and observations per country.

    Planned as (country, icao24) then country, so a hot country is reduced map-side before either
    shuffle instead of being counted distinct in one task.
    """
    per_aircraft = el.groupBy("country", "icao24").agg(F.count(F.lit(1)).alias("n"))
    return per_aircraft.groupBy("country").agg(
        F.count("icao24").alias("aircraft"), F.sum("n").cast("bigint").alias("observations")
    )


def aircraft_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return aircraft_counts(load_elements(spark, data_dir).select("country", "icao24"))


def aircraft_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per country (1% standard error)."""
    el = load_elements(spark, data_dir).select("country", "icao24")
    return el.groupBy("country").agg(F.approx_count_distinct("icao24", 0.01).cast("bigint").alias("aircraft"))


def dwell_in_bbox(el: DataFrame, bbox: dict = BBOX) -> DataFrame:
    """Per aircraft seen inside the box: first and last poll time there and the number of polls.

    Elements are reduced to one row per (aircraft, poll) first, a partial aggregate, so the per-
    aircraft step counts distinct polls without gathering an aircraft's rows in one task.
    """
    inside = within_bbox(el, **bbox).where(F.col("icao24").isNotNull())
    per_poll = inside.groupBy("icao24", "poll_id").agg(F.min("polled_at").alias("polled_at"))
    return per_poll.groupBy("icao24").agg(
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.count(F.lit(1)).alias("polls"),
    )


def aircraft_dwell_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each aircraft stayed in view of the fixed bounding box of the flight feed."""
    return dwell_in_bbox(load_elements(spark, data_dir))


LATEST_FIELDS = ["poll_id", "polled_at", "callsign", "country", "longitude", "latitude", "velocity",
                 "vertical_rate", "on_ground"]


def latest_states(el: DataFrame) -> DataFrame:
    keyed = el.where(F.col("icao24").isNotNull()).select("icao24", *LATEST_FIELDS)
    return tables.latest_by_key(keyed, "icao24", ["polled_at", "poll_id"])


def merge_latest_states(current: DataFrame | None, el: DataFrame) -> DataFrame:
    """Merge polls into the latest-state table; merging the same polls again changes nothing."""
    new = latest_states(el)
    return new if current is None else tables.merge_latest(current, new, "icao24", ["polled_at", "poll_id"])


def aircraft_latest_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all polls into the latest-state table kept at folder ``table`` (by default a new one)."""
    elements = load_elements(spark, data_dir)
    return tables.update(spark, table or storage.fresh_dir(spark, "aircraft-states"), lambda known: merge_latest_states(known, elements))


def tracks(el: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Per aircraft, its positions ordered by time, poll, latitude and longitude.

    Each row of the result holds an aircraft's whole track, as asked. The ordering work is split:
    positions are first gathered and sorted per (aircraft, time bucket) in parallel, and the per-
    aircraft step only concatenates its already sorted buckets in bucket order, so no task sorts a
    whole long track.
    """
    pts = el.where(
        F.col("icao24").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(
        "icao24",
        F.floor(F.unix_micros("polled_at") / F.lit(bucket_s * 1_000_000)).cast("long").alias("bucket"),
        F.struct("polled_at", "poll_id", "latitude", "longitude").alias("p"),
    )
    per_bucket = pts.groupBy("icao24", "bucket").agg(
        F.transform(
            F.array_sort(F.collect_list("p")),
            lambda p: F.struct(
                p["polled_at"].alias("polled_at"), p["latitude"].alias("latitude"), p["longitude"].alias("longitude")
            ),
        ).alias("points")
    )
    return per_bucket.groupBy("icao24").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("bucket", "points"))), lambda b: b["points"])
        ).alias("points")
    )


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks(load_elements(spark, data_dir))


EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two positions in degrees, the shorter way round."""
    half = [F.sin(F.radians(b - a) / 2) for a, b in ((lat, lat2), (lon, lon2))]
    chord = half[0] * half[0] + F.cos(F.radians(lat)) * F.cos(F.radians(lat2)) * half[1] * half[1]
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))


def moves(el: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Each aircraft's positions (``at``) in order of time, each with the one before (``last``, null for the first) and the distance between.

    Positions that are missing, NaN or infinite are left out. An aircraft's positions are ordered in
    spans of ``bucket_s``, so one code that many aircraft send doesn't meet in one task.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("latitude", "longitude")]
    points = el.where(F.col("icao24").isNotNull() & finite[0] & finite[1]).select(
        "icao24",
        F.floor(F.unix_seconds("polled_at") / bucket_s).alias("bucket"),
        F.struct("polled_at", "poll_id", "latitude", "longitude").alias("at"),
    )
    step = great_circle_km(*(F.col(c) for c in ("last.latitude", "last.longitude", "at.latitude", "at.longitude")))
    return windows.with_neighbour(points, "icao24", "bucket", "at", "at", "last").withColumn("km", step)


def _seconds_between(earlier: str, later: str) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 1e6


def legs(el: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each aircraft's flights: a new one begins where it was out of sight for more than ``gap_s``."""
    starts = F.col("last").isNull() | (_seconds_between("last.polled_at", "at.polled_at") > gap_s)
    points = moves(el).select("icao24", "bucket", "at", F.when(starts, F.col("at.polled_at")).alias("start"), F.when(starts, 0.0).otherwise(F.col("km")).alias("km"))
    points = tables.write_version(el.sparkSession, points, "flight-points")
    flown = windows.with_latest(points, "icao24", "bucket", "at", "start", "leg_start")
    return flown.groupBy("icao24", "leg_start").agg(F.max("at.polled_at").alias("leg_end"), F.count("*").alias("points"), F.sum("km").alias("distance_km"))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aircraft's separate flights with their times and the distance flown."""
    return legs(load_elements(spark, data_dir))


def too_fast(el: DataFrame, limit: float = 1000.0) -> DataFrame:
    """Pairs of consecutive positions that an aircraft could only have reached above ``limit`` m/s.

    Positions of the same moment have no speed and are passed over. One wrong position can give two pairs,
    there and back.
    """
    speed = F.col("km") * 1000 / _seconds_between("last.polled_at", "at.polled_at")
    timed = moves(el).where("last.polled_at != at.polled_at")
    pairs = timed.select("icao24", F.col("last.polled_at").alias("from_at"), F.col("at.polled_at").alias("to_at"), F.col("km").alias("distance_km"), speed.alias("speed"))
    return pairs.where(F.col("speed") > limit)


def impossible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported positions that can't follow from the one before, as faulty or faked transponders send them."""
    return too_fast(load_elements(spark, data_dir))


def transitions(el: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Counts of (from_state, to_state) over consecutive observations of each aircraft.

    Consecutive means in (polled_at, poll_id) order; a pair with equal poll times is no transition.
    An aircraft's observations are split into time buckets, so even an aircraft holding a large
    share of all rows is ordered in many tasks. Within a bucket ``lag`` finds the predecessor; the
    first row of a bucket takes the last row of the aircraft's previous non-empty bucket, found from
    one summary row per (aircraft, bucket).
    """
    obs = el.where(F.col("icao24").isNotNull() & F.col("vertical_rate").isNotNull()).select(
        "icao24",
        "polled_at",
        "poll_id",
        records.vertical_state(F.col("vertical_rate")).alias("state"),
        F.floor(F.unix_seconds("polled_at") / F.lit(bucket_s)).cast("long").alias("bucket"),
    )
    order = ["polled_at", "poll_id"]
    w = Window.partitionBy("icao24", "bucket").orderBy(*order)
    inner = obs.select(
        "icao24",
        "bucket",
        "polled_at",
        "state",
        F.lag("polled_at").over(w).alias("prev_at"),
        F.lag("state").over(w).alias("prev_state"),
    )
    ends = obs.groupBy("icao24", "bucket").agg(
        F.max_by(F.struct("polled_at", "state"), F.struct(*order)).alias("last"),
    )
    wb = Window.partitionBy("icao24").orderBy("bucket")
    carried = ends.select("icao24", "bucket", F.lag("last").over(wb).alias("carry"))
    joined = inner.join(carried, ["icao24", "bucket"], "left")
    prev_at = F.coalesce(F.col("prev_at"), F.col("carry.polled_at"))
    prev_state = F.when(F.col("prev_at").isNotNull(), F.col("prev_state")).otherwise(F.col("carry.state"))
    pairs = joined.where(prev_at.isNotNull() & (prev_at != F.col("polled_at"))).select(
        prev_state.alias("from_state"), F.col("state").alias("to_state")
    )
    return counts.count_by(pairs, "from_state", "to_state", name="transitions")


def climb_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitions(load_elements(spark, data_dir))


def velocity_stats(el: DataFrame) -> DataFrame:
    v = el.where(F.col("velocity").isNotNull() & ~F.isnan("velocity"))
    return v.groupBy("country").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("velocity").alias("avg_velocity"),
        F.max("velocity").alias("max_velocity"),
    )


def velocity_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return velocity_stats(load_elements(spark, data_dir).select("country", "velocity"))


# Reference SQL (DuckDB dialect) stating what the flight jobs return, used by the tests.
ELEMENTS_SQL = """
SELECT poll_id, polled_at, s.icao24, s.callsign, s.origin_country AS country, s.longitude, s.latitude,
       s.velocity, s.vertical_rate, s.on_ground
FROM (SELECT poll_id, polled_at, unnest(states) AS s FROM flight_polls)
"""

FLIGHT_RECORDS_SQL = ELEMENTS_SQL

RAW_FLIGHTS_SQL = "SELECT line_id, value FROM flight_lines"


def _double_field_sql(name: str) -> str:
    """A JSON field as DOUBLE: numbers as they are, bare NaN and infinities as special values, else null."""
    path = f"'$.{name}'"
    return f"""CASE json_type(j, {path})
        WHEN 'DOUBLE' THEN json_extract(j, {path})::DOUBLE
        WHEN 'BIGINT' THEN json_extract(j, {path})::DOUBLE
        WHEN 'UBIGINT' THEN json_extract(j, {path})::DOUBLE
        WHEN 'VARCHAR' THEN CASE json_extract_string(j, {path})
            WHEN 'bare NaN' THEN 'NaN'::DOUBLE WHEN 'bare Infinity' THEN 'inf'::DOUBLE WHEN 'bare -Infinity' THEN '-inf'::DOUBLE END
    END AS {name}"""


def _string_field_sql(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') <> 'NULL' THEN json_extract_string(j, '$.{name}') END AS {name}"


# Flight lines parsed as DuckDB SQL. DuckDB's JSON reader rejects bare NaN and Infinity tokens, which
# the flight parser reads as doubles, so they are marked and quoted first; a line that is not a JSON object gives
# nulls.
PARSED_FLIGHTS_SQL = f"""
SELECT line_id,
       {", ".join(
           _double_field_sql(f.name) if isinstance(f.dataType, T.DoubleType) else _string_field_sql(f.name)
           for f in schemas.FLIGHT.fields
       )}
FROM (
    SELECT line_id, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
    FROM (
        SELECT line_id, regexp_replace(value, '(:\\s*)(NaN|-?Infinity)(\\s*[,}}])', '\\1"bare \\2"\\3', 'g') AS v
        FROM flight_lines
    )
)
"""

FLIGHTS_BY_COUNTRY_SQL = f"SELECT country, count(*) AS count FROM ({PARSED_FLIGHTS_SQL}) GROUP BY country"

FLIGHTS_BY_STATE_SQL = f"""
SELECT (CASE WHEN vertical_rate = 0 THEN 0 WHEN vertical_rate > 0 THEN 1 ELSE -1 END)::INT AS state, count(*) AS count
FROM ({PARSED_FLIGHTS_SQL})
GROUP BY state
"""

# Latest state per aircraft: its element from the latest poll, ties by the higher poll id.
AIRCRAFT_LATEST_STATE_SQL = f"""
SELECT icao24, poll_id, polled_at, callsign, country, longitude, latitude, velocity, vertical_rate, on_ground
FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY polled_at DESC, poll_id DESC) AS rn
    FROM ({ELEMENTS_SQL})
    WHERE icao24 IS NOT NULL
)
WHERE rn = 1
"""

AIRCRAFT_DWELL_IN_BBOX_SQL = f"""
SELECT icao24, min(polled_at) AS first_seen, max(polled_at) AS last_seen, count(DISTINCT poll_id) AS polls
FROM ({ELEMENTS_SQL})
WHERE icao24 IS NOT NULL
  AND latitude BETWEEN {BBOX["lat_min"]} AND {BBOX["lat_max"]}
  AND longitude BETWEEN {BBOX["lon_min"]} AND {BBOX["lon_max"]}
GROUP BY icao24
"""

AIRCRAFT_BY_COUNTRY_SQL = f"""
SELECT country, count(DISTINCT icao24) AS aircraft, count(*) AS observations FROM ({ELEMENTS_SQL}) GROUP BY country
"""

VELOCITY_STATS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS observations, avg(velocity) AS avg_velocity, max(velocity) AS max_velocity
FROM ({ELEMENTS_SQL}) WHERE velocity IS NOT NULL AND NOT isnan(velocity) GROUP BY country
"""

FLIGHT_TRACKS_SQL = f"""
SELECT icao24, list({{'polled_at': polled_at, 'latitude': latitude, 'longitude': longitude}}
                    ORDER BY polled_at, poll_id, latitude, longitude) AS points
FROM ({ELEMENTS_SQL}) WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY icao24
"""

CLIMB_TRANSITIONS_SQL = f"""
SELECT prev_state AS from_state, state AS to_state, count(*) AS transitions FROM (
    SELECT polled_at, state,
           lag(polled_at) OVER w AS prev_at, lag(state) OVER w AS prev_state
    FROM (
        SELECT icao24, polled_at, poll_id,
               (CASE WHEN vertical_rate = 0 THEN 0 WHEN vertical_rate > 0 OR isnan(vertical_rate) THEN 1
                     ELSE -1 END)::INT AS state
        FROM ({ELEMENTS_SQL}) WHERE icao24 IS NOT NULL AND vertical_rate IS NOT NULL
    )
    WINDOW w AS (PARTITION BY icao24 ORDER BY polled_at, poll_id)
) WHERE prev_at IS NOT NULL AND prev_at <> polled_at
GROUP BY from_state, to_state
"""
