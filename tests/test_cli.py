"""The command line runs a named job and writes its rows."""

import os

from pushyield import jobs
from pushyield.__main__ import main


def test_job_command_writes_rows(spark, sf01, scratch):
    out = os.path.join(scratch, "top")
    main(["job", "top_cells_by_revenue", sf01, out, "--param", "k=3"])
    written = spark.read.parquet(out)
    expected = jobs.top_cells_by_revenue(spark, sf01, k=3)
    assert written.count() == expected.count() == 15
    assert written.exceptAll(expected).count() == 0
