"""The JDBC reader cuts the timeslice range into parallel slices."""

import datetime as dt

from pushyield.sources.jdbc import jdbc_slices


def test_slices_cover_the_range():
    opts = jdbc_slices(dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1), 31)
    assert opts == {"partitionColumn": "timeslice", "lowerBound": "2024-03-01 00:00:00",
                    "upperBound": "2024-04-01 00:00:00", "numPartitions": "31"}
