import os

import pytest


@pytest.fixture
def texts(spark):
    """Makes a documents table from texts; ids count from 0, and every column but doc_id may be null."""
    def make(*rows, source="s"):
        return spark.createDataFrame([(i, t, None, source, None) for i, t in enumerate(rows)],
                                     "doc_id long, text string, lang string, source string, score long")
    return make


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
