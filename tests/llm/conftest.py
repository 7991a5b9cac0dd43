"""Fixture for the operator tests: one Spark session."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def spark():
    from postlens.session import build_session
    os.environ["TZ"] = "UTC"
    session = build_session("local[4]", app_name="postlens-llm-tests", shuffle_partitions=4)
    yield session
    session.stop()
