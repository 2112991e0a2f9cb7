import pytest


@pytest.fixture(scope="session")
def corpus_dir(larger_sample_dir) -> str:
    """Return the directory of the 1,000-document sample, which is large enough for training."""
    return larger_sample_dir


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, so rows span multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    return session
