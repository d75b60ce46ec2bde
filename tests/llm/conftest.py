"""Fixtures for the text operator tests."""

import pytest

from patronmap.llm import tables


@pytest.fixture
def nothing_is_small(at_scale, monkeypatch):
    """Return a session with automatic and explicit broadcasts disabled, so every join uses its large-data strategy."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_ENTRIES", -1)
    return at_scale
