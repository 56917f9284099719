"""Spark session and tokenizer fixtures for the corpus operator tests."""

import os

import pytest
import tokenizers
from pyspark.sql import SparkSession

from gridhaul.llm.frames import MAX_BROADCAST_ROWS_SETTING
from gridhaul.llm.tiles import BLOCK_BYTES_SETTING
from gridhaul.operators.groups import MAX_GROUP_ROWS_SETTING


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session that simulates large inputs: multiple partitions and no broadcast joins."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, -1)
    session.conf.set(BLOCK_BYTES_SETTING, 16 << 10)
    session.conf.set(MAX_GROUP_ROWS_SETTING, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session


@pytest.fixture(scope="session")
def library_tokenizer():
    """Return a loader for the `tokenizers` reference implementation that our encoder must match."""
    return lambda name: tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
