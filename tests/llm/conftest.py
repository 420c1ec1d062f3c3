import pytest


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the realistic, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
