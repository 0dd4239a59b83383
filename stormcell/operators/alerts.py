"""Proximity alerts: which watched locations have a tornado detection nearby.

Distances are joined through a latitude/longitude cell grid: each location
is expanded to the cells its radius can reach, each detection sits in one
cell, and the exact haversine test runs only on pairs sharing a cell.  This
keeps the join linear in the matches instead of locations x detections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stormcell.functions.scoring import round_half_even
from stormcell.functions.geo import (DEFAULT_POINT, DEFAULT_RADIUS_KM, covering_cells, haversine_km,
                                     lat_cell, lon_cell, rounded_km)

# Most detection rows a join broadcasts.  Detections hold at most one latest
# row per station and day, so they grow with the calendar and the station
# network, not with the prediction volume: ten years of a few hundred
# stations stay below it.  The bound is checked before each broadcast.
MAX_BROADCAST_DETECTIONS = 1_000_000


def watched_locations(locations: DataFrame) -> DataFrame:
    """Locations with coordinates; a NULL radius means the default radius."""
    return locations.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .select("location_id", F.col("lat").alias("loc_lat"), F.col("lon").alias("loc_lon"),
                F.coalesce(F.col("radius_km"), F.lit(DEFAULT_RADIUS_KM)).alias("radius_km"))


def _placed(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"lat_cell": lat_cell("latitude"), "lon_cell": lon_cell("longitude")})


def detections(latest: DataFrame) -> DataFrame:
    """Latest rows that detect a tornado, placed in their grid cell."""
    return _placed(latest.filter(F.col("tornado_detected") == 1).select("day", "sensor", "probability", "latitude", "longitude"))


def build_side(dets: DataFrame, max_rows: int | None = None):
    """How to join detections: a function hinting each detection frame as the join's build side.

    The detections are counted once.  Within ``max_rows`` they are
    broadcast, so the location side (which grows with the data and whose
    size the planner cannot see through ``explode``) is streamed in place.
    Beyond it a sort-merge join is requested, so the planner never broadcasts
    the location side instead.
    """
    limit = MAX_BROADCAST_DETECTIONS if max_rows is None else max_rows
    if dets.count() <= limit:
        return F.broadcast
    return lambda df: df.hint("merge")


def _expand(locs: DataFrame, radius) -> DataFrame:
    return locs.withColumn("cell", F.explode(covering_cells("loc_lat", "loc_lon", radius))) \
        .select("*", "cell.lat_cell", "cell.lon_cell").drop("cell")


def pairs_within(locs: DataFrame, dets: DataFrame, side=None) -> DataFrame:
    """(location, detection) pairs whose rounded distance is within the location's radius."""
    side = side or build_side(dets)
    cand = _expand(locs, F.col("radius_km")).join(side(dets), ["lat_cell", "lon_cell"])
    return cand.withColumn("distance_km", rounded_km(haversine_km("loc_lat", "loc_lon", "latitude", "longitude"))) \
        .filter(F.col("distance_km") <= F.col("radius_km"))


def _days_of(latest: DataFrame) -> DataFrame:
    """One row per day: the day's highest detection probability (0 if none)."""
    return latest.groupBy("day").agg(
        F.coalesce(F.max(F.when(F.col("tornado_detected") == 1, F.col("probability"))),
                   F.lit(0.0)).alias("max_probability"))


def _location_days(locs: DataFrame, days: DataFrame) -> DataFrame:
    """Every location paired with every day.

    The result is by definition locations x days.  The day list (one entry
    per calendar day, bounded by the calendar) is computed once as a scalar
    subquery and each location partition expands it locally, so neither
    side is shuffled or joined.
    """
    day_list = days.agg(F.collect_list(F.struct(*days.columns)).alias("_days")).scalar()
    return locs.select(*locs.columns, F.explode(day_list).alias("_d")).select(*locs.columns, "_d.*")


def proximity_alerts(latest: DataFrame, locations: DataFrame) -> DataFrame:
    """For every watched location and every day with a valid prediction, its alert state.

    ``stations_in_range`` counts the day's detections within the radius,
    ``closest_km`` is the nearest (NULL if none), ``max_probability`` the
    highest probability among all the day's detections (0 if none),
    ``status_sensor`` the smallest in-range station or ``NONE`` and
    ``nearest_sensor`` the nearest in-range station (ties: smallest).

    Only locations and in-range pairs are shuffled and sorted.  A location's
    days without a detection in range, most of the result, are added last and
    in place.
    """
    locs = watched_locations(locations)
    pairs = pairs_within(locs, detections(latest)).select("location_id", "day", "distance_km", "sensor")
    # One row without a day keeps each location.  A fixed number of partitions: small as they are, all days come from them.
    partitions = int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = pairs.unionByName(locs.select("location_id"), allowMissingColumns=True).repartition(partitions, "location_id") \
        .groupBy("location_id", "day").agg(
            F.count("distance_km").alias("stations_in_range"), F.min("distance_km").alias("closest_km"),
            F.coalesce(F.min("sensor"), F.lit("NONE")).alias("status_sensor"),
            F.min(F.struct("distance_km", "sensor"))["sensor"].alias("nearest_sensor"))
    state = F.struct(*near.columns[1:])
    found = near.groupBy("location_id").agg(F.collect_list(F.when(F.col("day").isNotNull(), state)).alias("_found"))
    days = _days_of(latest)
    quiet = F.array_except(days.agg(F.collect_list("day")).scalar(), F.transform("_found", lambda s: s["day"]))
    safe = F.transform("_quiet", lambda day: F.struct(
        day.alias("day"), F.lit(0).cast("long").alias("stations_in_range"), F.lit(None).cast("double").alias("closest_km"),
        F.lit("NONE").alias("status_sensor"), F.lit(None).cast("string").alias("nearest_sensor")))
    return found.withColumn("_quiet", quiet) \
        .select("location_id", F.explode(F.concat("_found", safe)).alias("_s")).select("location_id", "_s.*") \
        .join(F.broadcast(days), "day") \
        .select("location_id", "day", (F.col("stations_in_range") > 0).alias("alert"), "stations_in_range", "closest_km",
                "max_probability", "status_sensor", "nearest_sensor")


def alert_coverage(latest: DataFrame, locations: DataFrame, sites: DataFrame) -> DataFrame:
    """Whether each watched location was on alert, safe or unwatched on each day with a valid prediction.

    ``reporting`` counts the stations in range that sent anything that day,
    ``silent`` the listed ones in range that sent nothing.  A location that
    no reporting station reaches is ``unknown``, not safe.
    """
    locs = watched_locations(locations)
    reports = _placed(latest.select("day", "sensor", "latitude", "longitude", "tornado_detected"))
    side = build_side(reports)
    stations = _placed(sites.select("radar_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude")))
    near = pairs_within(locs, stations).select("location_id", "radar_id")
    none = F.lit(None).cast("long")
    # One row per location and day, then one per report in range and one per listed station that was heard.
    days = _location_days(locs.join(near.groupBy("location_id").agg(F.count("*").alias("near")), "location_id", "left")
                          .select("location_id", "near"), latest.select("day").distinct())
    grid = days.select("location_id", "day", "near", none.alias("flag"), none.alias("heard"))
    reported = pairs_within(locs, reports, side).select("location_id", "day", none.alias("near"), F.col("tornado_detected").cast("long").alias("flag"), none.alias("heard"))
    heard = near.join(side(latest.select("day", "sensor")), F.col("radar_id") == F.col("sensor")) \
        .select("location_id", "day", none.alias("near"), none.alias("flag"), F.lit(1).cast("long").alias("heard"))
    counts = grid.unionByName(reported).unionByName(heard).groupBy("location_id", "day").agg(
        F.count("flag").alias("reporting"), (F.coalesce(F.max("near"), F.lit(0)) - F.count("heard")).alias("silent"), F.max("flag").alias("flag"))
    status = F.when(F.col("flag") == 1, "alert").when(F.col("reporting") > 0, "safe").otherwise("unknown")
    return counts.select("location_id", "day", "reporting", "silent", status.alias("status"))


def alert_transitions(alerts: DataFrame) -> DataFrame:
    """Days on which a location's alert is raised or cleared, from its per-day alert states.

    Each location's days with a valid prediction are compared in date order
    with the previous one; a location starts safe, so an alert on its first
    day is ``raised``.  ``previous_day`` is NULL for a first day.  The
    window is per location, whose rows are bounded by the calendar.
    """
    w = Window.partitionBy("location_id").orderBy("day")
    prev = F.lag("alert").over(w)
    marked = alerts.select(
        "location_id", "day", F.lag("day").over(w).alias("previous_day"),
        F.when(F.col("alert") & ~F.coalesce(prev, F.lit(False)), F.lit("raised"))
         .when(~F.col("alert") & F.coalesce(prev, F.lit(False)), F.lit("cleared")).alias("change"),
        "stations_in_range", "closest_km", "nearest_sensor")
    return marked.filter(F.col("change").isNotNull())


def nearest_detections(latest: DataFrame, locations: DataFrame, k: int = 10) -> DataFrame:
    """For each location and day, the ``k`` closest detections, whatever the radius.

    A day holds at most one latest row per station, so its detections fit one
    array.  Each location takes its distance from every station once and ranks
    each day's detections in place: only the locations themselves are
    shuffled, so that rows of one id meet.
    """
    dets = detections(latest)
    stations = dets.select("latitude", "longitude").distinct().agg(F.sort_array(F.collect_list(F.struct("latitude", "longitude"))).alias("_stations"))
    numbered = stations.select(F.posexplode("_stations").alias("_station", "_at")).select("_station", "_at.*")
    same_place = dets["latitude"].eqNullSafe(numbered["latitude"]) & dets["longitude"].eqNullSafe(numbered["longitude"])
    by_day = dets.join(numbered, same_place).groupBy("day").agg(F.collect_list(F.struct("_station", "sensor", "probability")).alias("_found"))
    # A fixed number of partitions: small as they are, the locations carry most of the work.
    partitions = int(latest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distance = lambda place, station: rounded_km(haversine_km(place["loc_lat"], place["loc_lon"], station["latitude"], station["longitude"]))
    places = watched_locations(locations).repartition(partitions, "location_id") \
        .groupBy("location_id").agg(F.collect_list(F.struct("loc_lat", "loc_lon")).alias("_places")) \
        .withColumn("_stations", stations.scalar()) \
        .select("location_id", F.transform("_places", lambda place: F.transform("_stations", lambda station: distance(place, station))).alias("_km"))
    ranked = F.sort_array(F.flatten(F.transform("_km", lambda km: F.transform("_found", lambda found: F.struct(
        F.get(km, found["_station"]).alias("distance_km"), found["sensor"].alias("sensor"), found["probability"].alias("probability"))))))
    return _location_days(places, dets.select("day").distinct()).join(build_side(dets)(by_day), "day") \
        .select("location_id", "day", F.posexplode(F.slice(ranked, 1, k)).alias("rank", "_near")) \
        .select("location_id", "day", (F.col("rank") + 1).alias("rank"), "_near.sensor", "_near.distance_km", "_near.probability")


def distance_ranking(latest: DataFrame, lat: float = DEFAULT_POINT[0], lon: float = DEFAULT_POINT[1]) -> DataFrame:
    """Every station's latest row of each day with its distance from a point, nearest first.

    ``rank`` is 1 + the number of the day's rows strictly closer.  The window
    is per day, whose size is bounded by the number of stations.
    """
    d = latest.withColumn("distance_km", rounded_km(haversine_km(F.lit(lat), F.lit(lon), "latitude", "longitude")))
    w = Window.partitionBy("day").orderBy("distance_km")
    return d.select("day", "sensor", "distance_km", F.rank().over(w).cast("int").alias("rank"),
                    "tornado_detected", "probability").orderBy("day", "distance_km", "sensor")


def network_summary(latest: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per day: stations reporting, stations detecting, their share in percent, locations on alert."""
    per_day = latest.groupBy("day").agg(
        F.count("*").alias("stations"),
        F.count_if(F.col("tornado_detected") == 1).alias("detecting"))
    on_alert = alerts.groupBy("day").agg(F.count_if("alert").alias("locations_on_alert"))
    return per_day.join(on_alert, "day", "left").select(
        "day", "stations", "detecting",
        (F.lit(100.0) * F.col("detecting") / F.col("stations")).alias("detecting_pct"),
        F.coalesce("locations_on_alert", F.lit(0)).cast("long").alias("locations_on_alert"))


def map_features(latest: DataFrame, active_only: bool = False) -> DataFrame:
    """Map markers: detections sized ``12 + 10 p``, clear stations size 5 unless ``active_only``."""
    det = F.col("tornado_detected") == 1
    out = latest.select(
        "day", "sensor",
        F.when(det, F.lit("detection")).otherwise(F.lit("clear")).alias("kind"),
        "latitude", "longitude", "probability",
        F.when(det, F.lit(12.0) + F.lit(10.0) * F.col("probability")).otherwise(F.lit(5.0)).alias("marker_size"))
    return out.filter(F.col("kind") == "detection") if active_only else out


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def alert_report(alerts: DataFrame, locations: DataFrame) -> DataFrame:
    """Human-readable alert lines with fixed rounding (half-even) and ``DD - MM - YYYY`` dates."""
    loc = locations.select("location_id", "name", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    j = alerts.join(loc, "location_id")
    return j.select(
        "location_id", "day", _trim_ws(F.col("name")).alias("name"),
        F.date_format("day", "dd - MM - yyyy").alias("day_text"),
        F.when(F.col("alert"), F.lit("ALERT")).otherwise(F.lit("SAFE")).alias("status_text"),
        F.format_string("%.1f%%", round_half_even(F.lit(100.0) * F.col("max_probability"), 1)).alias("probability_text"),
        F.when(F.col("closest_km").isNull(), F.lit("-"))
         .otherwise(F.format_string("%.1f km", round_half_even("closest_km", 1))).alias("closest_text"),
        F.format_string("%.4f, %.4f", round_half_even("_lat", 4), round_half_even("_lon", 4)).alias("position_text"),
    )
