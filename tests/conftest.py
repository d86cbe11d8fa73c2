import os
import shutil

import pytest

from eduspark.session import build_session
from eduspark.sources.schemas import SCHEMAS, schema_of


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="eduspark-tests", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    """A dataset folder in which every table is empty."""
    base = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        spark.createDataFrame([], schema_of(name)).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.fixture
def folder(spark, tmp_path, empty_tables):
    """Writes rows given as dicts to a new dataset folder; other tables are empty."""
    def write(**tables):
        for name in SCHEMAS:
            if name not in tables:
                shutil.copytree(empty_tables / f"{name}.parquet", tmp_path / f"{name}.parquet")
                continue
            schema = spark.createDataFrame([], schema_of(name)).schema
            full = [tuple(r.get(f.name) for f in schema.fields) for r in tables[name]]
            spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write
