"""Trips that callers ask about: from where to where, counted by area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinloom import config
from pinloom.functions import timecols, urls
from pinloom.operators import logs, spatial


def ends(requests: DataFrame, keys: tuple[str, ...] = config.DESTINATION_KEYS) -> DataFrame:
    """The requests that name both ends of a trip, with the points `origin` and `destination`.

    The origin is that of a directions call, or else the point of the URL. The destination
    is the first valid point among the parameters `keys`, tried in their order."""
    rows = logs.lateral(requests, _url=urls.url_text(F.col("path"), F.col("query_string")))
    rows = logs.lateral(rows, _params=urls.params(F.col("_url")))
    rows = logs.lateral(rows, _firsts=urls.first_values(F.col("_params")))
    rows = logs.lateral(rows, destination=urls.pair_point(F.col("_firsts"), keys)).where(F.col("destination").isNotNull())
    rows = logs.lateral(rows, origin=F.coalesce(urls.directions_origin(F.col("_url"), F.col("_params")), urls.url_point(F.col("_firsts"))))
    return rows.where(F.col("origin").isNotNull()).drop("_url", "_params", "_firsts")


def flows(trips: DataFrame, cells: DataFrame, triplets: DataFrame, zone: str = config.ZONE) -> DataFrame:
    """Requests per month, origin pincode and destination pincode; null where a point lies in
    no area. Equal trips are counted before their points, each looked up once, are located."""
    rounded = [F.round(f"{end}.{axis}", 6).alias(f"{end}_{axis}") for end in ("origin", "destination") for axis in ("lat", "lng")]
    counted = (trips.select(timecols.local_month(F.col("created_at"), zone).alias("month"), *rounded)
               .groupBy("month", *(f"{end}_{axis}" for end in ("origin", "destination") for axis in ("lat", "lng")))
               .agg(F.count(F.lit(1)).alias("requests")))
    points = counted.select(F.inline(F.array(*(F.struct(F.col(f"{end}_lat").alias("lat"), F.col(f"{end}_lng").alias("lng"))
                                               for end in ("origin", "destination"))))).distinct()
    found = spatial.contains_join(points, cells).join(triplets, "area_id", "left").select("lat", "lng", "geo_pincode")
    for end in ("origin", "destination"):
        counted = counted.join(found.toDF(f"{end}_lat", f"{end}_lng", f"{end}_pincode"), [f"{end}_lat", f"{end}_lng"], "left")
    return counted.groupBy("month", "origin_pincode", "destination_pincode").agg(F.sum("requests").alias("requests"))
