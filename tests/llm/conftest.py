import pytest

from certifeed.llm import corpus


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch):
    """Force every join to use the code path for lookup tables that are too large to broadcast."""
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", -1)
