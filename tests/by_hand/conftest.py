import pytest

from careloom.jobs import JOBS
from tests.support import write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on just the given rows."""
    return lambda job_name, tables, **options: JOBS[job_name](
        spark, write_tables(tmp_path, tables), **options
    )
