import pytest

from tests.support import settings_of


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use just enough shuffle partitions for every operator to run multiple tasks."""
    with settings_of(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield
