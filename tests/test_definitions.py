"""Test that every job with reference SQL matches it on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventferry.catalog import get_reference_sql, jobs
from tests.support import assert_matches_sql

DEFINED_JOBS = {name: job for name, job in jobs().items() if get_reference_sql(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name, tables):
        job = DEFINED_JOBS[name]
        assert_matches_sql(
            job(spark, data_dirs[tables]), data_dirs[tables], get_reference_sql(job)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
