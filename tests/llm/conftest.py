from __future__ import annotations

import pytest

from wattloom.llm.corpus import BROADCAST_SETTING


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Create a session with broadcast joins disabled, to exercise the shuffle joins used for large data."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session


@pytest.fixture(params=["spark", "unbroadcast"])
def session(request):
    return request.getfixturevalue(request.param)
