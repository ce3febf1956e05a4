import pytest

from tests.support import sample_archive_path


@pytest.fixture
def corpus() -> str:
    return sample_archive_path("sf0.01")
