"""Fixtures for all tests. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rowhouse.operators import ordered, skew
from rowhouse.storage.location import Location
from tests.support.files import sample_folder
from tests.support.odd_site import (
    write_empty_site,
    write_mixed_site,
    write_edge_case_site,
)
from tests.support.session import settings, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location.of(spark, tmp_path)


@pytest.fixture
def store(spark, tmp_path) -> Location:
    """Expose ``folder`` through ViewFs, which, like an object store, cannot concatenate files."""
    mount_table = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return Location.of(spark, f"viewfs://{mount_table}/data")


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force large-scale query plans on small data: disable auto-broadcast and salt hot keys."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 16)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(scope="session")
def mixed_site(tmp_path_factory, odd_site) -> str:
    sample_dir = sample_folder("sf0.01")
    return write_mixed_site(tmp_path_factory.mktemp("mixed-site"), sample_dir, odd_site)


@pytest.fixture(scope="session")
def large_site() -> str:
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return write_edge_case_site(tmp_path_factory.mktemp("odd-site"))


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return write_empty_site(tmp_path_factory.mktemp("empty-site"))


@pytest.fixture
def site(request) -> str:
    """Resolve a query test's data directory from a fixture name or a ``--site`` path."""
    return (
        request.param
        if os.path.isdir(request.param)
        else request.getfixturevalue(request.param)
    )


def pytest_addoption(parser) -> None:
    parser.addoption(
        "--site", action="append", help="a data folder to check the queries on"
    )


def pytest_generate_tests(metafunc) -> None:
    if "site" in metafunc.fixturenames:
        sites = metafunc.config.getoption("site", None) or ["mixed_site"]
        metafunc.parametrize("site", sites, indirect=True)
