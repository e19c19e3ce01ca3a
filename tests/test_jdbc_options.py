"""JDBC read and write options (no database is started by the tests)."""

from __future__ import annotations

import pytest

from lastro.sources.jdbc import jdbc_options, partition_options


def test_partition_options_split_into_ranges():
    opts = partition_options("id", 1, 1000, 8)
    assert opts == {"partitionColumn": "id", "lowerBound": "1", "upperBound": "1000", "numPartitions": "8"}
    with pytest.raises(ValueError):
        partition_options("id", 1, 2, 0)


def test_credentials_come_from_the_caller():
    opts = jdbc_options("jdbc:postgresql://db/warehouse", "bancos", user="etl", password="secret")
    # Made-up credentials for the test.
    assert opts["user"] == "etl" and opts["password"] == "secret"
    assert "password" not in jdbc_options("jdbc:postgresql://db/warehouse", "bancos")
