"""Shared fixture: one Spark session for all tests."""

from __future__ import annotations

import pytest

import support


@pytest.fixture(scope="session")
def spark():
    from postlens.session import build_session
    support.use_utc()
    session = build_session("local[4]", app_name="postlens-tests", shuffle_partitions=4)
    yield session
    session.stop()

