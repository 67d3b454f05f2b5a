import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds a small DataFrame over several partitions from rows and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
