"""Times are written as UTC text whatever the session time zone says."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.time import iso_millis, iso_offset_from_millis


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata", "Pacific/Chatham"])
def test_formatting_ignores_the_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:10 UTC-free wall clock on the day New York skips 02:00-03:00
        ms = [1772935806146, 1761559635000, 1761559636061, 0, -1, 253402300799999]
        df = spark.createDataFrame([(m,) for m in ms], "ms bigint")
        rows = df.select(
            iso_millis(F.timestamp_millis("ms")).alias("z"), iso_offset_from_millis(F.col("ms")).alias("o")
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for m, r in zip(ms, rows):
        instant = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=m)
        assert r.z == instant.strftime("%Y-%m-%dT%H:%M:%S.") + f"{instant.microsecond // 1000:03d}Z"
        assert r.o == instant.isoformat()
