import os

import pytest

from panelcast.llm.queries import load_default_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture
def scattered(setting):
    """Keep small inputs in multiple partitions so that results must be merged across tasks."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 97)


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return a data directory with enough labelled documents to measure accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
