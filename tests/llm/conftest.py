import pytest


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the sample corpus directory."""
    return str(data_dir / "sf0.01")
