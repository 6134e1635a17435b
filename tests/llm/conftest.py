import pytest

from cirrolake.session import overridden


@pytest.fixture
def as_if_large(spark):
    """Simulate a large corpus by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(params=["spark", "as_if_large"], ids=["small", "large"])
def any_plan(request):
    request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def export(data_root) -> str:
    return str(data_root / "sf0.1")
