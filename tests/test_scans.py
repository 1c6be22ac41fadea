"""Test preference vectors and lists from tasks that scan stored tables, not shipped copies."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from halfstar.operators.parcels import deserialize_batches, sealed_tightly
from halfstar.sources.scratch import get_shared_folder


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def get_stored_bytes(spark):
    files = Path(urlparse(get_shared_folder(spark)).path).rglob("*.parquet")
    return sum(file.stat().st_size for file in files)


def test_compact_serialization_round_trip():
    ids = [-(2**63), 0, 2**63 - 1]
    lists = [[2**60], [], [-1, 5]]
    table = pa.table(
        {"sorted": ids, "mixed": ids[::-1], "lists": lists, "value": [0.1, None, 3]}
    )
    [actual] = deserialize_batches(pa.chunked_array([[sealed_tightly(table)]]))
    assert actual.to_pydict() == table.to_pydict()
