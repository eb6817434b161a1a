"""Tests for sketches, sampling and iterative algorithms against exact, locally computed results. IDs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from civitally.operators import markov
from civitally.operators.markov import solve_absorbing_chain
from civitally.plans.audits.sampling import sample_per_district
from civitally.plans.audits.table_health import find_hot_keys, refresh_column_statistics
from civitally.plans.citizens.reach import citizen_sketches, estimate_citizens_served
from civitally.plans.impact.apportionment import balance_to_targets
from civitally.plans.workflow.durations import estimate_wait_percentiles
from civitally.plans.workflow.status_log import compute_outcome_probabilities
from civitally.sources.schemas import CUBE_RECORDS
from tests.frames import assert_rows, frame, rows_of, create_sparse_df
from tests.sample_sources import january, make_history_row, source_table, sources


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    keys = spark.range(100_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 60 = 1 THEN 0 WHEN id % 300 = 2 THEN -7 WHEN id % 10 < 9 THEN id END"
    )
    exact = Counter(key for (key,) in keys.dropna().collect())
    hot_keys = find_hot_keys(
        {"full": keys, "only nulls": frame(spark, "key bigint", (None,))}
    ).collect()
    assert {(row.kind, row.key_value, row.total_rows) for row in hot_keys} == {
        ("full", k, exact.total()) for k in (-1, 0)
    }
    assert all(
        abs(row.row_estimate - exact[row.key_value]) <= 0.005 * exact.total()
        for row in hot_keys
    )


def test_citizens_are_counted_once_at_each_aggregation_level(spark):
    def make_applications(cnic_column, ids, created_at):
        return [
            {"id": n, cnic_column: f"{n:05d}-0000000-0", "created_at": created_at}
            for n in ids
        ]

    undated = make_applications("cnic", [1, 1, 2], None)
    tables = sources(
        spark,
        vehicle_applications=make_applications(
            "cnic", range(4001), datetime(2024, 5, 1)
        )
        + undated,
        hunting_applications=make_applications(
            "applicant_cnic", range(3001, 6001), datetime(2024, 6, 1)
        ),
        driving_licenses=[{"id": 1, "cnic": "123", "applied_date": date(2025, 1, 1)}],
    )
    exact = {
        ("vehicle", "2024"): (4000, 4000),
        ("vehicle", "unknown"): (3, 2),
        ("vehicle", "ALL"): (4003, 4000),
        ("hunting", "2024"): (3000, 3000),
        ("hunting", "ALL"): (3000, 3000),
        ("ALL", "2024"): (7000, 6000),
        ("ALL", "unknown"): (3, 2),
        ("ALL", "ALL"): (7003, 6000),
    }
    actual = {
        tuple(row[:2]): tuple(row[2:])
        for row in estimate_citizens_served(citizen_sketches(tables)).collect()
    }
    assert actual == {
        group: (rows, pytest.approx(citizens, rel=0.03))
        for group, (rows, citizens) in exact.items()
    }


def test_percentile_rank_error_is_within_half_a_percent(spark):
    rng, applied = random.Random(6), date(2025, 1, 1)
    waits = {None: [rng.randint(-30, 3000) for _ in range(8000)], "rare": [7]}
    licenses = [
        (kind, applied + timedelta(wait))
        for kind, group in waits.items()
        for wait in group
    ] + [("open", None)]
    rows = [
        {
            "id": n,
            "updated_at": january(day),
            "license_type": kind,
            "applied_date": applied,
            "issued_date": issued_on,
        }
        for n, (kind, issued) in enumerate(licenses)
        for day, issued_on in ((1, applied), (2, issued))
    ]
    estimates = estimate_wait_percentiles(
        source_table(spark, "driving_licenses", *rows)
    ).collect()
    assert len(estimates) == 6
    for row in estimates:
        group, quantile = waits[row.license_type], row.percentile / 100
        assert (row.timed, row.days in group) == (len(group), True)
        assert (
            sum(wait <= row.days for wait in group)
            >= (quantile - 0.005) * len(group) - 1
        )
        assert (
            sum(wait < row.days for wait in group)
            <= (quantile + 0.005) * len(group) + 1
        )


def test_stratified_audit_sample_is_uniform_and_deterministic(spark):
    applications = spark.range(5003).selectExpr(
        "id", "if(id < 5000, string(id % 50), 'tiny') AS district"
    )
    sample = sample_per_district(applications)
    sample_rows = sample.collect()
    assert Counter(row.district for row in sample_rows) == {
        str(district): 20 for district in range(50)
    } | {"tiny": 3}
    assert sum(row.weight for row in sample_rows) == pytest.approx(5003)
    assert abs(np.mean([row.id / 5000 for row in sample_rows]) - 0.5) < 1.2 / math.sqrt(
        len(sample_rows)
    )
    assert rows_of(sample_per_district(applications.repartition(7))) == rows_of(sample)
    assert rows_of(sample_per_district(applications, seed=1)) != rows_of(sample)


def test_catalog_statistics_do_not_count_blanks_or_nan_as_null(spark, tmp_path):
    rows = [
        (1, "", float("nan"), b"", None),
        (1, " ", float("nan"), b"\x00", None),
        (2, None, 1.0, None, None),
    ]
    df = frame(
        spark,
        "id bigint, text string, score double, flag binary, at timestamp_ntz",
        *rows,
    )
    df.write.parquet(str(tmp_path / "driving_licenses.parquet"))
    expected = [
        ("id", 3, 0, 2),
        ("text", 3, 1, 2),
        ("score", 3, 0, 2),
        ("flag", 3, 1, 2),
        ("at", 3, 3, 0),
    ]
    assert_rows(refresh_column_statistics(spark, str(tmp_path)), expected)


def test_balanced_volumes_match_iterative_proportional_fitting(spark):
    services = {"new": 5_000_000, "renewal": 30, "copy": 700}
    districts = {"north": 90, "south": 9, None: 1}
    reported = np.array([[0, 10**6, 3], [40_000, 0, 0], [5, 5, 900]])
    tallies = [
        {"system_name": "arms", "service": service, "district": district, "apps": apps}
        for service, row in zip(services, reported.tolist(), strict=True)
        for district, count in zip(districts, row, strict=True)
        for apps in (count, -4)
    ]
    targets = [
        ("arms", service, total)
        for service, total in (services | {"retired": 0}).items()
    ]
    balanced = balance_to_targets(
        frame(
            spark, "system_name string, service string, target_apps bigint", *targets
        ),
        frame(
            spark,
            "district_id_applied_from_title string",
            *zip(Counter(districts).elements()),
        ),
        create_sparse_df(spark, CUBE_RECORDS, *tallies),
    )

    cells = reported + 1.0
    service_totals = np.array([*services.values()])
    district_totals = np.array([*districts.values()]) / 100 * service_totals.sum()
    for _ in range(20_000):
        cells *= (service_totals / cells.sum(axis=1))[:, None]
        cells *= district_totals / cells.sum(axis=0)
    cell_keys = [
        (service, district or "Unknown")
        for service in services
        for district in districts
    ]
    actual = {(row.service, row.district): row.apps for row in balanced.collect()}
    assert actual == pytest.approx(
        dict(zip(cell_keys, cells.flat, strict=True)), rel=1e-9
    )


def test_outcome_probabilities_match_fixed_point_iteration(spark):
    rng = random.Random(7)
    paths = [
        [1, *rng.choices([1, 2, None], k=rng.randrange(6)), *rng.choice([[8], [9], []])]
        for _ in range(60)
    ]
    paths.append([2] * 25)
    steps = [
        (app_id, day, status)
        for app_id, path in enumerate(paths)
        for day, status in enumerate(path, 1)
    ]
    history = [
        make_history_row(-n, app_id, status, january(day))
        for n, (app_id, day, status) in enumerate(steps)
    ]
    history += [
        make_history_row(1, None, 5, january(1)),
        make_history_row(2, 0, 5, None),
    ]
    lookups = source_table(
        spark, "lookups", {"id": 9, "list_name": "statuses", "title": "Delivered"}
    )
    actual = compute_outcome_probabilities(
        source_table(spark, "application_histories", *history), lookups
    ).collect()

    successors = defaultdict(list)
    for path in paths:
        for status, next_status in zip(
            path, [*path[1:], "delivered" if path[-1] == 9 else "ended"], strict=True
        ):
            successors[status].append(next_status)
    estimates = dict.fromkeys(successors, np.zeros(2)) | {
        "delivered": np.array([1, -1]),
        "ended": np.array([0, -1]),
    }
    for _ in range(400):
        for status, targets in successors.items():
            estimates[status] = np.mean(
                [estimates[next_status] for next_status in targets], axis=0
            ) + [0, 1]
    expected = {
        status: pytest.approx((len(targets), *estimates[status]))
        for status, targets in successors.items()
    }
    assert {row.status_id: tuple(row[2:]) for row in actual} == expected


def test_state_elimination_matches_dense_solver_with_high_probability_cycle(spark):
    cycle = [
        (1, 2, False, 10**6),
        (2, 1, False, 10**6),
        (2, None, True, 990),
        (1, 3, False, 10),
    ]
    rare_edges = [
        (3, 3, False, 50),
        (3, 4, False, 99),
        (3, 1, False, 1),
        (4, None, False, 99),
        (5, 1, False, 7),
    ]
    transitions = frame(
        spark,
        "state int, next int, is_success boolean, count bigint",
        *cycle,
        *rare_edges,
    )
    dense, eliminated = (
        sorted(solve_absorbing_chain(transitions, max_dense_states=limit).collect())
        for limit in (5, 2)
    )
    assert np.array(eliminated) == pytest.approx(np.array(dense), rel=1e-9)
    assert dense[0].steps_left > 1000


@pytest.mark.parametrize("states", [1002, 2500])
def test_cycle_among_rare_states_needs_no_extra_elimination_pass(
    spark, monkeypatch, states
):
    rare_cycle = [
        (0, 1, False, 500),
        (1, 0, False, 499),
        (1, 2, False, 1),
        (2, 0, False, 1),
    ]
    forward = [(state, state + 1, False, 900) for state in range(2, states - 1)]
    terminal = [(state, None, state % 3 == 0, 700) for state in range(2, states)]
    transitions = frame(
        spark,
        "state int, next int, is_success boolean, count bigint",
        *rare_cycle,
        *forward,
        *terminal,
    )
    dense = sorted(
        solve_absorbing_chain(transitions, max_dense_states=states).collect()
    )
    passes = []
    original_fn = markov._substituted
    monkeypatch.setattr(
        markov, "_substituted", lambda *args: passes.append(1) or original_fn(*args)
    )
    assert np.array(
        sorted(solve_absorbing_chain(transitions).collect())
    ) == pytest.approx(np.array(dense), rel=1e-9)
    assert 1 <= len(passes) <= 4 and dense[0].steps_left > 999
