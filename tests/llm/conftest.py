"""Dataset fixtures used only by the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def large_dir():
    """Dataset with 10,000 documents and enough labels to test classifier quality."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"
