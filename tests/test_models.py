"""Evaluate the models on held-out rows with known ground truth. All personal data is synthetic."""

import math
import random
import string
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitally.plans.citizens.linkage import link_records
from civitally.plans.citizens.master import publish_citizens, record_citizens
from civitally.plans.models import license_wait
from civitally.plans.models.demand import (
    fit_seasonal_trend,
    forecast_demand,
    service_demand_forecast,
)
from civitally.plans.models.license_wait import predict_waits, score_waits
from civitally.plans.models.rejection import FORM_CODE_COLUMNS, predict_rejections
from civitally.plans.models.training import NotConvergedError
from civitally.plans.models.unusual import score_applications
from civitally.sources.catalog import read_table
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import CUBE_RECORDS
from tests.frames import assert_rows, rows_of, create_sparse_df
from tests.sample_sources import (
    january,
    payment,
    make_history_row,
    source_table,
    sources,
)

ARMS_FORM_SCHEMA = ", ".join(
    f"{code} int" for code in [*FORM_CODE_COLUMNS, "permanent_district_id"]
) + (
    ", id bigint, applicant_dob date, application_created_at timestamp_ntz, is_rejected int, is_eligible_by_dc int"
)


def test_rejection_probabilities_match_true_rates_without_label_leakage(
    spark, tmp_path
):
    rng, rates = random.Random(8), {1: 0.1, 2: 0.7}
    rows = []
    for i in range(3000):
        weapon_type = rng.choice([1, 2])
        created_at = datetime(2025 + i % 3 // 2, 6, 1)
        outcome = {
            "is_rejected": int(rng.random() < rates[weapon_type]),
            "is_eligible_by_dc": 1,
        }
        rows.append(
            {
                "id": i,
                "weapon_type_id": weapon_type,
                "application_created_at": created_at,
            }
            | outcome
        )
    arms = create_sparse_df(
        spark, ARMS_FORM_SCHEMA, *rows, {"id": -1}, {"id": -2, "weapon_type_id": 99}
    )
    predictions = predict_rejections(arms, str(tmp_path / "model"))

    probs = dict(predictions.rows.select("id", "chance").collect())
    assert len(probs) == 1002
    assert 0 < probs[-1] < 1 and 0 < probs[-2] < 1
    assert all(
        abs(probs[row["id"]] - rates[row["weapon_type_id"]]) < 0.05
        for row in rows[2::3]
    )
    rejected, accepted = (
        [probs[row["id"]] for row in rows[2::3] if row["is_rejected"] == label]
        for label in (1, 0)
    )
    expected_auc = (np.sign(np.subtract.outer(rejected, accepted)).mean() + 1) / 2
    assert predictions.quality["area_under_roc"] == pytest.approx(expected_auc)

    relabeled = arms.withColumn(
        "is_rejected", F.expr("if(year(application_created_at) = 2026, 1, is_rejected)")
    )
    rescored = predict_rejections(relabeled, str(tmp_path / "again")).rows
    assert dict(rescored.select("id", "chance").collect()) == pytest.approx(probs)


def test_predict_waits_is_robust_to_outliers(spark, tmp_path):
    rng = random.Random(9)
    base_waits = {"learner": 4, "heavy": 30}
    district_factors = {"north": 1, "south": 3}
    rows = []
    for i in range(1500):
        kind = rng.choice([*base_waits])
        district = rng.choice([*district_factors])
        applied = date(2022 + i % 5, 2, 1)
        wait = (
            1100
            if i % 101 == 0
            else round(
                base_waits[kind] * district_factors[district] * rng.uniform(0.9, 1.1)
            )
        )
        dates = {
            "applied_date": applied,
            "issued_date": applied + timedelta(wait),
            "updated_at": january(1),
        }
        rows.append({"id": i, "license_type": kind, "district_name": district} | dates)
    unseen = {
        "id": -1,
        "license_type": "tram",
        "applied_date": date(2026, 5, 5),
        "issued_date": date(2026, 5, 1),
    }
    licenses = source_table(
        spark, "driving_licenses", *rows, unseen | {"updated_at": january(1)}
    )
    scored = {
        row.id: row
        for row in predict_waits(licenses, str(tmp_path / "model")).rows.collect()
    }

    assert len(scored) == 301
    assert scored[-1].actual_days is None and 0 <= scored[-1].predicted_days < 100
    for row in rows[4::5]:
        expected_days = (
            base_waits[row["license_type"]] * district_factors[row["district_name"]]
        )
        assert scored[row["id"]].predicted_days == pytest.approx(expected_days, rel=0.1)
    assert (
        score_waits(licenses.filter("id = 4"), str(tmp_path / "model")).first()
        == scored[4]
    )


def test_forecast_demand_extrapolates_trend_and_seasonality_without_lookahead(spark):
    def make_row(district, level, month):
        apps = round(
            level * (1 + month / 20) * (1 + 0.3 * math.sin(month * math.pi / 6))
        )
        ym = f"{2023 + (month + 9) // 12}-{(month + 9) % 12 + 1:02d}"
        return {"system_name": "arms", "district": district, "ym": ym, "apps": apps}

    rows = [
        make_row(district, level, month)
        for district, level in (("north", 1000), (None, 90))
        for month in range(35)
    ]
    rows += [
        make_row("only lately", 50, 33),
        make_row("north", 1, 0) | {"ym": "2022-13"},
    ]
    cube = create_sparse_df(spark, CUBE_RECORDS, *rows)
    forecast = forecast_demand(cube)
    assert Counter(row.district for row in forecast.collect()) == {
        "north": 6,
        "Unknown": 6,
    }
    assert all(
        row.forecast_apps == pytest.approx(row.actual_apps, rel=0.03)
        for row in forecast.collect()
    )
    forecast_without_holdout = forecast_demand(cube.filter("ym <= '2026-02'"))
    select_exprs = ["district", "ym", "round(forecast_apps, 6)"]
    assert rows_of(forecast_without_holdout.selectExpr(*select_exprs)) == rows_of(
        forecast.selectExpr(*select_exprs)
    )


def test_models_beat_baselines_on_provided_dataset(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.1")
    metrics = predict_rejections(
        read_table(spark, data_dir, "arms_applications"), str(tmp_path / "arms")
    ).quality
    assert metrics["area_under_roc"] >= 0.68
    assert metrics["mean_chance"] == pytest.approx(metrics["rejection_rate"], abs=0.04)

    waits = predict_waits(
        read_table(spark, data_dir, "driving_licenses"), str(tmp_path / "driving")
    )
    actual = np.array(waits.rows.select("actual_days").dropna().collect())
    assert (
        waits.quality["mean_absolute_error"]
        <= 0.7 * np.abs(actual - np.median(actual)).mean()
    )

    demand = service_demand_forecast(spark, data_dir)
    assert (
        demand.selectExpr(
            "sum(abs(forecast_apps - actual_apps)) / sum(actual_apps)"
        ).first()[0]
        <= 0.38
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(10)
    history_rows = []
    vouchers = []
    for application_id in range(300):
        ts = january(1)
        for status in [1, 2] * 200 + [3] if application_id == 2 else [1, 2, 3]:
            history_rows.append(
                make_history_row(
                    len(history_rows), application_id, status, ts, "vehicle"
                )
            )
            ts += timedelta(
                hours=rng.uniform(20, 28) * (300 if application_id == 1 else 1)
            )
        vouchers.append(
            payment(
                application_id,
                application_id,
                50_000 if application_id == 0 else 500,
                "vehicle",
            )
        )
    vouchers += [
        payment(900, 3, 500, "vehicle"),
        payment(901, 4, 10**6),
        payment(902, 999, -1, "vehicle"),
    ]
    vouchers.append(payment(903, 0, -(10**12), "vehicle"))
    applications = [{"id": i} for i in range(301)]
    tables = sources(
        spark,
        vehicle_applications=applications,
        application_histories=history_rows,
        vouchers=vouchers,
    )
    scored = sorted(score_applications(tables).collect(), key=lambda row: -row.score)
    assert {row.application_id: row.reason for row in scored[:4]} == {
        0: "fee",
        1: "timing",
        2: "path",
        3: "fee",
    }
    assert all(math.isfinite(row.score) for row in scored)
    assert (len(scored), {row.reason for row in scored[4:]}, scored[-1].score) == (
        301,
        {None},
        0,
    )


def test_link_records_handles_typos_transliteration_and_missing_ids_without_merging_relatives(
    spark,
):
    rng = random.Random(11)
    to_cyrillic = str.maketrans(
        string.ascii_lowercase, "".join(map(chr, range(0x430, 0x430 + 26)))
    )

    def rand_str(length, alphabet=string.ascii_lowercase):
        return "".join(rng.choices(alphabet, k=length))

    vehicle, hunting = [], []
    for person in range(120):
        if person % 3 == 0:
            family = {
                "contact": "03" + rand_str(9, string.digits),
                "permanent_address": rand_str(20),
            }
            family["father_name"] = rand_str(9)
        name = f"e{rand_str(5)} {rand_str(6)}"
        cnic = rand_str(13, "123456789")
        dob = date(1960, 1, 1) + timedelta(person)
        base_record = family | {"applicant_name": name, "cnic": cnic, "dob": dob}
        variants = [
            {},
            {"applicant_name": name.translate(to_cyrillic)},
            {"cnic": cnic[:5] + "0" + cnic[6:]},
            {
                "cnic": "0000000000000",
                "applicant_name": f" É{name[1:].upper()}",
                "dob": date(1900, 1, 1),
            },
            dict.fromkeys([*family, "cnic"])
            | {"applicant_name": name.translate(to_cyrillic)},
        ]
        vehicle += [
            base_record | variant | {"id": person * 10 + i}
            for i, variant in enumerate(variants)
        ]
        hunting.append(
            {
                "id": person * 10,
                "applicant_dob": dob,
                "permanent_address": family["permanent_address"],
            }
        )
    blank_rows = [
        {"id": 5000 + 10 * i, "applicant_name": "", "permanent_address": "NULL"}
        for i in range(3)
    ]
    linked = link_records(
        sources(
            spark,
            vehicle_applications=vehicle,
            hunting_applications=hunting,
            owners=blank_rows,
        )
    )

    clusters = Counter(
        (row.record_id // 10, row.person_id, row.person_records)
        for row in linked.collect()
    )
    assert len(clusters) == len({person_id for _, person_id, _ in clusters}) == 123
    assert all(
        reported_size == actual_size
        for (_, _, reported_size), actual_size in clusters.items()
    )


@pytest.mark.parametrize(
    ("history", "growth"), [(29, 1.1), (18, 1.1), (29, 0.9), (20, 1.0)]
)
def test_fit_seasonal_trend_preserves_seasonality_with_fast_growth_or_short_history(
    history, growth
):
    months = np.arange(history + 6)
    demand = 1000 * growth**months * (1 + 0.4 * np.sin(months * np.pi / 6))
    assert fit_seasonal_trend(demand[:history], 6)[history:] == pytest.approx(
        demand[history:], rel=0.08
    )


@pytest.mark.parametrize(
    "totals", [[], [0, 0, 0], [7], [0] * 28 + [5], [9] + [0] * 28, [3, -4, 5]]
)
def test_fit_seasonal_trend_returns_finite_forecast_for_degenerate_history(totals):
    curve = fit_seasonal_trend(np.array(totals, float), 6)
    assert (
        len(curve) == len(totals) + 6
        and np.isfinite(curve).all()
        and (curve >= 0).all()
    )


def test_unconverged_model_is_not_saved(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(license_wait, "MAX_ITERATIONS", 1)
    with pytest.raises(NotConvergedError):
        predict_waits(
            read_table(spark, small_dir, "driving_licenses"), str(tmp_path / "model")
        )
    assert not list(tmp_path.iterdir())


def test_skipped_initial_status_and_fast_repeated_transition_are_flagged(spark):
    rng, history_rows = random.Random(12), []
    for application_id in range(4000):
        ts = january(1)
        for step, status in enumerate([3] if application_id == 0 else [1, 2, 1, 2, 3]):
            history_rows.append(
                make_history_row(
                    len(history_rows), application_id, status, ts, "vehicle"
                )
            )
            ts += timedelta(
                hours=0.01 if (application_id, step) == (1, 2) else rng.uniform(20, 28)
            )
    tables = sources(
        spark,
        vehicle_applications=[{"id": i} for i in range(4000)],
        application_histories=history_rows,
    )
    flagged = (
        score_applications(tables)
        .filter("reason IS NOT NULL")
        .select("application_id", "reason")
    )
    assert_rows(flagged, [(0, "path"), (1, "timing")])


def test_link_records_tolerates_typos_without_merging_siblings_with_similar_names_and_ids(
    spark,
):
    rng, records = random.Random(13), []

    def rand_str(length, alphabet=string.ascii_lowercase):
        return "".join(rng.choices(alphabet, k=length))

    for family in range(60):
        household = {
            "contact": "03" + rand_str(9, string.digits),
            "permanent_address": rand_str(20),
        }
        father = rand_str(9)
        surname = rand_str(7)
        prefix = rand_str(12, "123456789")
        dob = date(1960, 3, 1) + timedelta(family)
        for sibling, first_name in enumerate(["asad", "amar", "abal"]):
            name = f"{first_name} {surname}"
            cnic = f"{prefix}{sibling + 1}"
            base_record = household | {
                "applicant_name": name,
                "father_name": father,
                "dob": dob.replace(1960 + 6 * sibling),
            }
            variants = [
                *[base_record | {"cnic": cnic}] * (4 - sibling),
                base_record | {"cnic": None},
                base_record | {"cnic": cnic[:8]},
                household | {"cnic": cnic[:9] + "0" + cnic[10:]},
                {"applicant_name": name, "cnic": cnic[:12]},
            ]
            records += [
                variant | {"id": (3 * family + sibling) * 10 + i}
                for i, variant in enumerate(variants)
            ]
    linked = dict(
        link_records(sources(spark, vehicle_applications=records))
        .select("record_id", "person_id")
        .collect()
    )

    confusion_matrix = Counter(
        (a // 10 == b // 10, linked[a] == linked[b]) for a, b in combinations(linked, 2)
    )
    true_positives = confusion_matrix[True, True]
    assert (
        true_positives / (true_positives + confusion_matrix[False, True]) >= 0.99
    ), "precision"
    assert (
        true_positives / (true_positives + confusion_matrix[True, False]) >= 0.99
    ), "recall"


def test_link_records_resolves_missing_id_when_same_name_candidates_have_more_records(
    spark,
):
    # All people and national IDs are synthetic. The first 40 have ID typos, making name+father a high-precision rule.
    rng, records = random.Random(14), []
    for person in range(44):
        cnic = "".join(rng.choices("123456789", k=13))
        dob = date(1950 + person, 2 + person % 8, 10 + person % 8)
        base_record = {
            "applicant_name": "".join(rng.choices(string.ascii_lowercase, k=9)),
            "father_name": "omar",
            "dob": dob,
        }
        variants = [{"cnic": cnic}, {"cnic": cnic[:5] + "0" + cnic[6:]}]
        if person >= 40:
            base_record["applicant_name"] = "asad khan"
            variants = [
                *[{"cnic": cnic}] * (45 - person),
                {"cnic": None, "dob": dob + timedelta(10)},
            ]
        records += [
            base_record | variant | {"id": person * 10 + i}
            for i, variant in enumerate(variants)
        ]
    linked = link_records(sources(spark, vehicle_applications=records)).collect()

    clusters = {(row.record_id // 10, row.person_id) for row in linked}
    assert (
        len(linked) == len(records)
        and len(clusters) == len({person_id for _, person_id in clusters}) == 44
    )


def test_publish_citizens_builds_master_record_by_majority_vote_and_tracks_lineage(
    spark, tmp_path
):
    dashed_cnic = "01234-5678901-2"
    cnic = "0123456789012"
    tables = sources(
        spark,
        vehicle_applications=[
            {"id": 1, "cnic": dashed_cnic, "applicant_name": " Zed ", "gender_id": 2},
            {"id": 2},
        ],
        owners=[
            {
                "id": 1,
                "cnic": cnic,
                "applicant_name": "Zed",
                "gender_id": 1,
                "contact": "0300-0000001",
            }
        ],
        arms_applications=[
            {
                "id": 7,
                "applicant_cnic": cnic,
                "applicant_name": "Abe",
                "profession_id": 4,
            }
        ],
    )
    master = ParquetTable(spark, str(tmp_path))
    assert +Counter(publish_citizens(tables, master)) == {"vehicle_applications": 1}
    assert_rows(master.read(), [(cnic, "Zed", None, 1, "03000000001", 4, 3, 2)])
    expected_lineage = [
        ("vehicle_applications", 1, cnic),
        ("owners", 1, cnic),
        ("arms_applications", 7, cnic),
    ]
    assert_rows(record_citizens(master).read(), expected_lineage)
