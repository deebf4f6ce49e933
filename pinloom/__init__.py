"""pinloom: location analytics on API logs and survey submissions, on Spark.

Points are recovered from request URLs, JSON payloads and free text, matched
to postal polygons with grid-cell spatial joins, resolved through the area
hierarchy to pincode, district and state, and rolled up into monthly reports.
"""

__all__ = ["config"]
