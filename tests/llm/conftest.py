from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import settings

settings.register_profile("patient", deadline=None, database=None)
settings.load_profile("patient")


@pytest.fixture(scope="session")
def sample(data_root) -> Path:
    return data_root / "sf0.01"
