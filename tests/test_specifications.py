"""Test that every job with a SQL specification matches it on both sample and edge-case extracts."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.catalog import JOBS
from creditloom.plans.datamart import Datamart
from creditloom.plans.stores import control_totals
from creditloom.policy import REPORTING_MONTHS
from creditloom.specifications import get_specification, list_specification_names
from tests.comparison import assert_matches_sql

SPECIFIED_JOBS = [name for name in list_specification_names() if name in JOBS]


def check(spark, folder, name):
    assert_matches_sql(JOBS[name](spark, folder), folder, get_specification(name))


@pytest.fixture(scope="module")
def comparisons(request, spark, lenient_spark, sample_extracts, awkward_extracts):
    """Run the selected comparisons concurrently, since small jobs spend most of their time in query planning."""
    setups = {
        "sample": (lenient_spark, sample_extracts("sf0.001")),
        "awkward": (spark, awkward_extracts),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_returns_specified_rows"
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["data"], case["name"]): pool.submit(
                check, *setups[case["data"]], case["name"]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("name", SPECIFIED_JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_job_returns_specified_rows(comparisons, data, name):
    comparisons[data, name].result()


def test_backfill_control_totals_match_specification(spark, awkward_extracts, tmp_path):
    mart = Datamart(spark, str(tmp_path))
    mart.backfill(awkward_extracts, REPORTING_MONTHS)
    assert_matches_sql(
        control_totals(mart, REPORTING_MONTHS),
        awkward_extracts,
        get_specification("control_totals"),
    )
