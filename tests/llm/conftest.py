"""Shared fixtures for the corpus operator tests."""

import pytest

from tastegrid.llm.subwords import SubwordEncoder


@pytest.fixture(scope="session")
def encoder() -> SubwordEncoder:
    return SubwordEncoder()
