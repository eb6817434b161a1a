"""Run reports concurrently in tests, since Spark overhead dominates their runtime on small tables."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from civitally.plans.listing import ReportFunction
from tests.conftest import Dataset
from tests.frames import get_query_plan, watching_writes

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
)


def assert_scalable(plan: str) -> None:
    assert "Physical Plan" in plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan


def run_selected_reports(
    request: pytest.FixtureRequest,
    dataset: Dataset,
    reports: Mapping[str, ReportFunction],
) -> Iterator[dict[str, Future]]:
    """Yield a future for each report that the selected tests need for this dataset. Use in a module-scoped fixture.

    A report fails if any DataFrame it writes or returns has an unscalable operator in its plan.
    """

    def run_report(name):
        result = reports[name](dataset.spark, dataset.path)
        assert_scalable(get_query_plan(result))
        return result.toArrow()

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params
        for item in items
        if request.fixturename in item.fixturenames
    ]
    with watching_writes(dataset.spark, assert_scalable), ThreadPoolExecutor(6) as pool:
        yield {
            case["name"]: pool.submit(run_report, case["name"])
            for case in cases
            if case["dataset"] == dataset.name
        }
        pool.shutdown(cancel_futures=True)
