"""Default settings of the enrichment jobs.

Every job takes these as keyword arguments; the values here are only the
defaults of a deployment whose logs use the endpoint names below.
"""

from __future__ import annotations

import datetime as dt

# Request endpoints whose calls are enriched (compared exactly).
ALLOWED_API_TYPES = (
    "/v3/geocode.json",
    "/v3/reverse_geocode.json",
    "/v3/directions.json",
    "/v3/distance.json",
    "/v3/distance_matrix.json",
    "/v3/nearby.json",
    "/v3/search.json",
    "/v3/snap_to_road.json",
    "/v3/isoline.json",
    "/v3/zone/contains.json",
    "/v3/postal_lookup.json",
    "/v3/places.json",
    "/v3/route_optimize.json",
    "/v3/eta.json",
    "/v3/address_check.json",
    "/v3/poi.json",
    "/v3/polyline.json",
    "/v4/search.json",
    "/v4/grid_encode.json",
    "/v4/grid_decode.json",
)

# Session-activity endpoints that carry a searched point (compared exactly).
SESSION_API_TYPES = (
    "/v3.2/brands/:brand_id/nearby_outlets.json",
    "/v3.2/brands/:brand_id/locate.json",
    "/v3.2/brands/:brand_id/search_outlets.json",
)

# Values that count as "no value" after trimming and case folding.
PLACEHOLDERS = ("", "yes", "no", "true", "false", "null", "none", "n/a", "na")

# Payload statuses that mark a failed call, after trimming and lower-casing.
FAILURE_STATUSES = ("failure", "failed", "error", "err")

# Query-parameter and JSON key names, matched in any case.
LAT_KEYS = ("lat", "latitude")
LNG_KEYS = ("lng", "lon", "long", "longitude")
PINCODE_KEYS = ("pincode", "pin_code", "postal_code", "zip", "zipcode")
DISTRICT_KEYS = ("district",)
STATE_KEYS = ("state",)
ADDRESS_KEYS = ("address", "formatted_address", "display_name")

# Waypoint-list parameters tried, in this order and exact case, for a point.
PAIR_KEYS = ("origins", "origin", "source", "path")
# Those tried for where a trip goes.
DESTINATION_KEYS = ("destinations", "destination", "dest")

# Administrative levels of the area hierarchy.
LEVEL_PINCODE = 55
LEVEL_DISTRICT = 8
LEVEL_STATE = 9

# Longest parent chain walked from a pincode area.
MAX_CHAIN_DEPTH = 10

# Load windows: length in days, wall-clock zone and the first window start.
WINDOW_DAYS = 3
ZONE = "+05:30"
ANCHOR = dt.datetime(2026, 1, 16, 18, 30, tzinfo=dt.timezone.utc)

# Distance fallback for submissions, in metres.
FALLBACK_RADIUS_M = 500.0

# Grid cell of the spatial joins, in degrees.
CELL_DEG = 0.1
# The same for districts, which are larger.
DISTRICT_CELL_DEG = 0.5

# Rows of one request id, requests or responses, that a single task of their join handles.
HOT_KEY_ROWS = 100_000

# Row bound below which a dimension-side table is broadcast.
BROADCAST_MAX_ROWS = 2_000_000

DEFAULT_PIPELINE = "api_enrichment"
ALL_ROWS_GROUP = "latlong"
