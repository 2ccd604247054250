"""The JDBC sink refuses bad batches before it opens any connection."""

from __future__ import annotations

import pytest

from kartwise.sinks.jdbc import append_jdbc

# Made up for the test: no database listens at this address, and none is reached.
URL = "jdbc:postgresql://db.invalid:5432/shop"


def test_empty_batch_writes_nothing(spark):
    batch = spark.createDataFrame([], "order_id bigint, v string")
    assert append_jdbc(batch, URL, "orders", ["order_id"]) == 0


def test_batch_size_must_be_positive(spark):
    batch = spark.createDataFrame([(1, "a")], "order_id bigint, v string")
    with pytest.raises(ValueError):
        append_jdbc(batch, URL, "orders", ["order_id"], batch_size=0)
