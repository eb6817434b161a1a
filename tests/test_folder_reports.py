"""Run each built-in report on the delivered, hostile and empty datasets, comparing it with its reference SQL if any."""

import inspect
from pathlib import Path

import pytest

from civitally import plans
from civitally.plans.listing import discover_reports
from tests.comparison import assert_matches_sql
from tests.concurrent_runs import run_selected_reports

REPORTS = discover_reports()


def sql_file(name: str) -> Path:
    return Path(inspect.getfile(REPORTS[name])).with_name(f"{name}.sql")


@pytest.fixture(scope="module")
def results(request, dataset):
    yield from run_selected_reports(request, dataset, REPORTS)


@pytest.mark.parametrize("name", REPORTS)
def test_report(dataset, results, name):
    if dataset.name == "hostile" and name.startswith("database_"):
        # This dataset contains dates that don't exist in Derby's calendar. The database tests load all its other rows.
        assert "that begins 1582-10-10" in str(results[name].exception())
        return
    result = results[name].result()
    if dataset.name == "delivered":
        assert result.num_rows > 0
    if sql_file(name).exists():
        assert_matches_sql(
            result, sql_file(name).read_text(encoding="utf-8"), dataset.path
        )


def test_every_sql_file_belongs_to_a_report():
    assert set(Path(plans.__file__).parent.rglob("*.sql")) <= set(
        map(sql_file, REPORTS)
    )
