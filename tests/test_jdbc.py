"""Tests for JDBC database settings."""

from dataclasses import replace

import pytest
from gridcast.sources.jdbc import Database
from gridcast.sources.meter_database import extract_energy_readings
from tests.support import at, collect_sorted_tuples


def test_url_selects_dialect_and_repr_omits_password():
    # The host and password are dummy test values.
    mysql = Database("jdbc:mysql://db.example/fleet", {"password": "made-up"})
    assert mysql.quote("dt") == "`dt`"
    assert Database("jdbc:sqlserver://db.example").quote("dt") == "[dt]"
    assert "made-up" not in repr(mysql)
