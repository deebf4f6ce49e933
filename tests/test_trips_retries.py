"""Trip flows and retries of rejected requests, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt

from pinloom.operators import trips
from pinloom.plans import api, retries, runs
from pinloom.sources.tables import Tables
from tests.test_runs import DAY, START, folder, rows

HERE, AWAY = "12.5,77.5", "20.5,80.5"


def test_trip_flows(spark, folder):
    calls = [
        (f"/v3/directions.json?origin={HERE}&destination={AWAY}", START),
        (f"/v3/directions.json?origin={HERE}&destination={AWAY}", START),
        (f"/v3/directions.json?origin={AWAY}&destination={HERE}", START),
        (f"/v3/matrix.json?lat=12.5&lng=77.5&destinations=0,5|{AWAY}&dest={HERE}", START),  # the first pair of a key decides
        (f"/v3/matrix.json?origins={HERE}&destination={HERE}&destination={AWAY}", START + 15 * DAY),  # so does its first value
        (f"/v3/matrix.json?origins={HERE}&Destination={AWAY}", START),  # another key
        (f"/v3/matrix.json?destination={AWAY}", START),  # no origin
        ("", START), (None, START),
    ]
    requests = spark.createDataFrame([(path, None, at) for path, at in calls], "path string, query_string string, created_at timestamp")
    t = Tables(spark, folder)
    found = trips.flows(trips.ends(requests), api.contain_cells(t), api.triplets(t))
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert rows(found) == sorted([(january, "560001", None, 2), (january, None, "560001", 1), (january, "560001", "560001", 1),
                                  (february, "560001", "560001", 1)], key=repr)


def test_nothing_to_retry(spark, folder, tmp_path):
    t = Tables(spark, folder)
    runs.load_windows(t.derive(request_logs=t.request_logs.where("id = 0")), str(tmp_path), [START])
    assert retries.retry_rejected_requests(t, str(tmp_path)).count() == 0
