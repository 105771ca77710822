import pytest

from linetally.llm.support.tasks import BATCH_BYTES_KEY
from linetally.session import overridden
from tests.conftest import LARGE_SCALE_CONF
from tests.llm.corpus import BENCHMARK, DOCUMENTS, PAGES, write_tables


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), DOCUMENTS, BENCHMARK, PAGES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(
    params=[{}, {**LARGE_SCALE_CONF, BATCH_BYTES_KEY: 8192}],
    ids=["small", "as_if_huge"],
)
def either_route(spark, request):
    """Run with both the default and the large-scale config (many batches and shards, hot keys, no broadcasts)."""
    with overridden(spark, request.param):
        yield
