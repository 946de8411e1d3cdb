"""Dataset fixture used only by the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def large_dir(data_root: str) -> str:
    """Path to the sample dataset with 10,000 documents, which has enough labels to evaluate a classifier."""
    return f"{data_root}/sf0.1"
