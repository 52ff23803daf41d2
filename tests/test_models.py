import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from cuffline.models import (
    audit,
    disposition,
    effects,
    forecast,
    jobs,
    segments,
    systolic,
)
from cuffline.plans import gold, silver
from cuffline.schema import (
    DIAGNOSES,
    MEDICATION_CATALOG,
    MEDICATIONS,
    PROCEDURES,
    VISIT_DATE,
    VISIT_ID,
    VISITS,
)
from tests.building import make_visit_form, make_raw_df, make_records
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows

SPLIT_DATE = jobs.FIRST_SCORED_DAY


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def date_at_offset(offset_days: int, start: date = date(2024, 1, 1)) -> str:
    return f"{start + timedelta(days=offset_days):%Y%m%d}"


def make_consolidated_df(spark, forms: list[tuple]):
    return spark.createDataFrame(
        gold.consolidate(make_records(spark, {VISITS: forms})).toArrow()
    )


@pytest.mark.parametrize(
    ("data", "has_signal"), [("sample_dir", True), ("messy_dir", False)]
)
def test_classifier_scores_every_holdout_visit(spark, request, data, has_signal):
    data_dir = request.getfixturevalue(data)
    result = jobs.disposition_classifier(spark, data_dir).toArrow()
    history = collect_rows(
        run_reference_sql(data_dir, "keyed_visit_history").select(
            result.column_names[:4]
        )
    )
    examples = [row for row in history if None not in row[2:]]
    assert_same_rows(
        result.select(range(4)), [row for row in examples if row[2] >= SPLIT_DATE]
    )

    train_labels = pd.Series([row[3] for row in examples if row[2] < SPLIT_DATE])
    scored = result.to_pandas()
    assert (
        set(scored.predicted) <= set(train_labels)
        and scored.confidence.between(0, 1).all()
    )
    if has_signal:
        baseline_accuracy = (scored.target_destino == train_labels.mode()[0]).mean()
        assert (
            scored.predicted == scored.target_destino
        ).mean() >= baseline_accuracy + 0.1


@pytest.mark.parametrize(("earlier", "expected"), [(0, None), (3, "ALTA")])
def test_classifier_excludes_holdout_visits_from_training(spark, earlier, expected):
    forms = [
        make_visit_form(n, "A", date_at_offset(n), destino_asegurado="ALTA")
        for n in range(earlier)
    ]
    forms += [
        make_visit_form(
            9, "A", 20240701, servicio_prestacional="NEW", destino_asegurado="CITADO"
        )
    ] * 5
    history_df = gold.visit_history(
        make_consolidated_df(spark, forms), keep=[VISIT_ID, VISIT_DATE]
    )
    result_df = disposition.predict_dispositions(history_df, SPLIT_DATE).select(
        "predicted"
    )
    assert collect_rows(result_df) == [(expected,)] * 5


@pytest.mark.parametrize(
    ("data", "least_area"), [("sample_dir", 0.65), ("large_dir", 0.75)]
)
def test_referral_risk_meets_min_auc_on_holdout_patients(
    spark, request, data, least_area
):
    data_dir = request.getfixturevalue(data)
    result = to_pandas(jobs.patient_referral_risk(spark, data_dir))
    latest_visits = run_reference_sql(data_dir, "gold_latest_visit").select(
        ["codigo_anonimizado", "target_destino"]
    )
    assert dict(zip(result.codigo_anonimizado, result.label)) == {
        patient: target.startswith("REFERIDO") or target == "HOSPITALIZADO"
        for patient, target in collect_rows(latest_visits.drop_null())
    }
    fold_sizes = result.fold.value_counts()
    assert (
        sorted(fold_sizes.index) == [0, 1, 2, 3, 4]
        and fold_sizes.max() - fold_sizes.min() <= 1
    )
    positive_scores, negative_scores = (
        result.risk[result.label == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= least_area


@pytest.mark.parametrize("targets", [["ALTA"], ["ALTA"] * 6 + ["HOSPITALIZADO"]])
def test_referral_risk_handles_very_small_cohorts(spark, targets):
    forms = [
        make_visit_form(n, f"P{n}", None, edad=None, destino_asegurado=t)
        for n, t in enumerate(targets)
    ]
    result = to_pandas(
        disposition.predict_referral_risks(
            gold.latest_visits(make_consolidated_df(spark, forms))
        )
    )
    assert len(result) == len(targets) and result.risk.between(0, 1).all()


def test_systolic_prediction_beats_last_reading_baseline(spark, sample_dir):
    result = to_pandas(jobs.systolic_regression(spark, sample_dir))
    daily_readings = (
        run_reference_sql(sample_dir, "measured_days")
        .to_pandas()
        .sort_values(VISIT_DATE)
    )
    daily_readings["previous_systolic"] = daily_readings.groupby(
        "codigo_anonimizado"
    ).systolic.shift()
    columns = list(result.columns[:4])
    expected = daily_readings[daily_readings[VISIT_DATE] >= SPLIT_DATE].dropna()[
        columns
    ]
    assert_same_rows(
        result[columns].itertuples(index=False), expected.itertuples(index=False)
    )
    errors = [
        np.linalg.norm(result[name] - result.systolic)
        for name in ("predicted", columns[3])
    ]
    assert errors[0] <= 0.95 * errors[1]


def test_systolic_prediction_does_not_leak_same_day_or_future_readings(spark):
    rng = random.Random(0)
    train_forms = [
        make_visit_form(n, f"P{n % 9}", date_at_offset(n), rng.randrange(110, 170), 80)
        for n in range(90)
    ]

    def predict(pressure: int) -> float:
        holdout_forms = [
            make_visit_form(n, "P1", date_at_offset(n), pressure, pressure - 50)
            for n in (200, 210)
        ]
        result_df = systolic.predict_systolic(
            make_records(spark, {VISITS: train_forms + holdout_forms}).visits,
            SPLIT_DATE,
        )
        return result_df.orderBy(VISIT_DATE).first()["predicted"]

    assert predict(100) == pytest.approx(predict(200))


@pytest.mark.parametrize(
    ("days", "expected"), [([200, 210], None), ([0, 10, 210], 150.0)]
)
def test_systolic_prediction_handles_insufficient_training_data(spark, days, expected):
    visits_df = make_records(
        spark,
        {VISITS: [make_visit_form(n, "A", date_at_offset(n), 150, 90) for n in days]},
    ).visits
    assert collect_rows(
        systolic.predict_systolic(visits_df, SPLIT_DATE).select("predicted")
    ) == [(expected,)]


def test_segments_are_compact(spark, sample_dir):
    result = to_pandas(jobs.patient_segments(spark, sample_dir))
    visits = run_reference_sql(sample_dir, "rated_visit_forms").to_pandas()
    valid_visits = visits[
        visits.in_cohort & visits.is_valid & visits.edad.between(0, 120)
    ]
    mean_aggs = {
        name: (source, "mean") for name, source in segments.MEAN_FEATURES.items()
    }
    expected = valid_visits.groupby("codigo_anonimizado").agg(
        readings=("edad", "size"), **mean_aggs
    )
    assert_same_rows(result.iloc[:, :5].itertuples(index=False), expected.itertuples())

    features = np.column_stack(
        [result[list(segments.MEAN_FEATURES)], np.log(result.readings)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_identical_patients_share_a_segment(spark):
    visits_df = make_records(
        spark, {VISITS: [make_visit_form(n, f"P{n}", None, 150, 90) for n in range(3)]}
    ).visits
    assert (
        collect_rows(segments.segment_patients(visits_df).select("segment"))
        == [(0,)] * 3
    )


def test_forecast_beats_daily_mean_baseline(spark, large_dir):
    result = to_pandas(jobs.visit_volume_forecast(spark, large_dir))
    visits = run_reference_sql(large_dir, "silver_visits").select(
        ["codigo_serv_prestacional", VISIT_DATE]
    )
    counts = visits.drop_null().to_pandas().value_counts()
    train_start, train_end = jobs.FORECAST_TRAINING
    train_counts = counts[
        [train_start <= visit_date <= train_end for _, visit_date in counts.index]
    ]
    daily_means = train_counts.groupby(level=0).sum() / 1004
    assert len(result) == 92 * len(daily_means)
    keys = zip(result.codigo_serv_prestacional, result.forecast_date)
    assert list(result.visits) == [counts.get(key, 0) for key in keys]
    baseline_error = (
        (result.codigo_serv_prestacional.map(daily_means) - result.visits).abs().sum()
    )
    assert (result.forecast - result.visits).abs().sum() <= 0.8 * baseline_error


def test_forecast_fits_weekly_seasonality_on_training_period_only(spark):
    monday_forms = [
        make_visit_form(n, "A", date_at_offset(7 * n)) for n in range(8)
    ] * 3
    out_of_period_forms = [
        make_visit_form(0, "A", visit_date)
        for visit_date in (None, 19000101, date_at_offset(57))
    ] * 50
    visits_df = make_records(spark, {VISITS: monday_forms + out_of_period_forms}).visits
    train_period = (date(2024, 1, 1), date(2024, 2, 25))
    horizon = (date(2024, 2, 26), date(2024, 2, 27))
    result_df = forecast.forecast_visits(visits_df, train_period, horizon)
    assert_same_rows(
        result_df, [("310", horizon[0], 0, 3.0), ("310", horizon[1], 50, 0.0)]
    )


def test_audit_flags_anomalies_relative_to_diagnosis(spark):
    # Synthetic visits: even IDs have hypertension and odd IDs diabetes, each with its own drug.
    visit_ids = range(400)
    drugs = {
        n: (n, "INSULIN", 1, 80) if n % 2 else (n, "LOSARTAN", 1, 2) for n in visit_ids
    }
    drugs |= {
        1: (1, "LOSARTAN", 1, 2),
        2: (2, "LOSARTAN", 1, 80),
        4: (4, "LOSARTAN", 40, 80),
    }
    tables = {
        VISITS: [make_visit_form(n, f"P{n}", 20240101) for n in visit_ids] * 2,
        DIAGNOSES: [(n, "E11" if n % 2 else "I10", "DEFINITIVO") for n in visit_ids],
        MEDICATIONS: list(drugs.values()),
        MEDICATION_CATALOG: [("LOSARTAN", "Losartan 50 mg")],
    }
    procedures = [
        (5, "SCAN", 1),
        *[(n, "ECG", 1, 500 if n == 6 else 5) for n in visit_ids],
    ]
    procedures_df = silver.cast_procedures_with_cost(
        make_raw_df(spark, PROCEDURES, procedures)
    )
    result = to_pandas(
        audit.score_visits(make_records(spark, tables), procedures_df)
    ).set_index(VISIT_ID)
    assert sorted(result.index) == list(visit_ids)
    assert_same_rows(
        result[result.score > 1][
            ["reason", "flagged_item", "flagged_drug"]
        ].itertuples(),
        [
            (1, "drugs", "LOSARTAN", "Losartan 50 mg"),
            (2, "prices", "LOSARTAN", "Losartan 50 mg"),
            (4, "amounts", "LOSARTAN", "Losartan 50 mg"),
            (5, "procedures", "SCAN", None),
            (6, "prices", "ECG", None),
        ],
    )


def test_audit_scores_each_visit_once_on_messy_data(spark, messy_dir):
    result = to_pandas(jobs.unusual_visit_scores(spark, messy_dir))
    visit_ids = (
        run_reference_sql(messy_dir, "silver_visits")[VISIT_ID]
        .drop_null()
        .unique()
        .to_pylist()
    )
    assert sorted(result[VISIT_ID]) == sorted(visit_ids)
    assert np.isfinite(result.score).all() and (result.score >= 0).all()


def test_drug_effect_is_recovered_despite_confounding(spark):
    # Synthetic patients whose systolic pressure regresses toward 140. The ineffective drug is more
    # likely at higher baselines, and only the other drug lowers pressure, by 8 mmHg.
    rng, forms, lines = random.Random(0), [], []
    for n in range(3000):
        baseline = rng.randrange(130, 190)
        drug = "USELESS" if rng.random() < (baseline - 125) / 70 else "WORKS"
        follow_up = (
            140 + 0.3 * (baseline - 140) - 8 * (drug == "WORKS") + rng.gauss(0, 5)
        )
        forms.append(make_visit_form(n, f"P{n}", date_at_offset(0), baseline, 80))
        forms.append(
            make_visit_form(None, f"P{n}", date_at_offset(60), int(follow_up), 80)
        )
        lines.append((n, drug, 30))
    forms += [
        make_visit_form(-1, "alone", date_at_offset(0), 250, 80),
        make_visit_form(None, "alone", date_at_offset(60), 200, 80),
    ]
    tables = {VISITS: forms, MEDICATIONS: [*lines, (-1, "UNMATCHED", 30)]}

    result = to_pandas(
        effects.estimate_drug_effects(make_records(spark, tables))
    ).set_index("cod_medicamento")
    assert result.crude_change["USELESS"] < result.crude_change["WORKS"]
    assert result.ci_low["WORKS"] < -8 < result.ci_high["WORKS"] < -7
    assert result.matched_users["UNMATCHED"] == 0 and np.isnan(
        result.effect["UNMATCHED"]
    )


def test_drug_effect_counts_each_patient_once_and_excludes_shared_codes(spark):
    # Synthetic patients with three drug starts each, plus one patient code shared by people of
    # different ages.
    rng, forms, lines = random.Random(1), [], []
    for n in range(1200):
        for episode, comparator in enumerate(("FIRST", "SECOND", "THIRD")):
            drug = "WORKS" if (n % 3, episode) == (0, 1) else comparator
            follow_up = 150 - 8 * (drug == "WORKS") + rng.gauss(0, 3)
            forms.append(
                make_visit_form(
                    3 * n + episode, f"P{n}", date_at_offset(200 * episode), 160, 80
                )
            )
            forms.append(
                make_visit_form(
                    None,
                    f"P{n}",
                    date_at_offset(200 * episode + 60),
                    round(follow_up),
                    80,
                )
            )
            lines.append((3 * n + episode, drug, 30))
    forms += [
        make_visit_form(
            -n, "SHARED", date_at_offset(40 * n), 240 - 9 * n, 80, edad=7 * n
        )
        for n in range(1, 13)
    ]
    tables = {VISITS: forms, MEDICATIONS: [*lines, (-2, "WORKS", 30)]}

    estimates_df = effects.estimate_drug_effects(make_records(spark, tables))
    result = estimates_df.where("cod_medicamento = 'WORKS'").first()
    assert (result.new_users, result.shared_codes) == (
        400,
        1,
    ) and 0 < result.comparators <= 800
    assert -9 < result.ci_low < -8 < result.ci_high < -7


def test_drug_effects_cover_same_drug_starts_as_unadjusted_comparison(
    spark, sample_dir
):
    result = {
        row[0]: row for row in jobs.adjusted_drug_effect(spark, sample_dir).collect()
    }
    unadjusted = collect_rows(
        run_reference_sql(sample_dir, "bp_change_after_drug_start")
    )
    assert len(result) == len(unadjusted) and {
        row.shared_codes for row in result.values()
    } == {0, 1}
    for code, patient_count, baseline, follow_up, _ in unadjusted:
        assert result[code].new_users + result[code].shared_codes == patient_count
        assert result[code].shared_codes or result[code].crude_change == pytest.approx(
            follow_up - baseline
        )


def test_drug_effects_count_every_drug_start_on_messy_data(spark, messy_dir):
    result_df = jobs.adjusted_drug_effect(spark, messy_dir)
    unadjusted = run_reference_sql(messy_dir, "bp_change_after_drug_start").select(
        [0, 1]
    )
    assert_same_rows(
        result_df.selectExpr("cod_medicamento", "new_users + shared_codes"), unadjusted
    )


def test_classifier_predicts_rare_label_under_extreme_class_imbalance(spark):
    rare_fields = {
        "servicio_prestacional": "REANIMACION",
        "destino_asegurado": "FALLECIDO",
    }
    forms = [
        make_visit_form(
            n, f"P{n}", date_at_offset(n % 100), **(rare_fields if n < 5 else {})
        )
        for n in range(6000)
    ]
    forms += [
        make_visit_form(-1, "A", 20240801, **rare_fields),
        make_visit_form(-2, "B", 20240801),
    ]
    history_df = gold.visit_history(
        make_consolidated_df(spark, forms), keep=[VISIT_ID, VISIT_DATE]
    )
    result_df = disposition.predict_dispositions(history_df, SPLIT_DATE).select(
        VISIT_ID, "predicted"
    )
    assert_same_rows(result_df, [(-1, "FALLECIDO"), (-2, "CITADO")])


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_odds_ratios_maximize_penalized_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    visits = run_reference_sql(data_dir, "gold_latest_visit").to_pandas()
    systolic_bp = visits.pres_art_sistolica
    diastolic_bp = visits.pres_art_diastolica
    is_valid = (
        systolic_bp.between(60, 260)
        & diastolic_bp.between(30, 160)
        & (systolic_bp > diastolic_bp)
        & visits.edad.between(0, 120)
    )
    visits = visits[is_valid].dropna(subset=["codigo_anonimizado", "target_destino"])
    terms = {
        "intercept": np.ones(len(visits)),
        "age": (visits.edad - 60) / 10,
        "systolic": (visits.pres_art_sistolica - 140) / 10,
        "diastolic": (visits.pres_art_diastolica - 90) / 10,
        "female": visits.sexo == "F",
        "higher_level": visits.nivel_eess > 1,
        "inpatient": visits.dias_hosp > 0,
        "medicated": visits.cant_tipos_medicamentos > 0,
    }
    outcome = visits.target_destino.str.match(r"REFERIDO|HOSPITALIZADO\Z").to_numpy(
        float
    )
    result = to_pandas(jobs.referral_risk_factors(spark, data_dir))
    assert list(result.term) == list(terms)
    assert set(zip(result.patients, result.events)) == {(len(visits), outcome.sum())}

    design_matrix = np.column_stack(list(terms.values()))
    coefficients = np.log(result.odds_ratio.to_numpy())
    probs = 1 / (1 + np.exp(-design_matrix @ coefficients))
    assert design_matrix.T @ (outcome - probs) == pytest.approx(coefficients, abs=1e-7)
    std_errors = np.sqrt(
        np.diag(
            np.linalg.inv(
                design_matrix.T * probs * (1 - probs) @ design_matrix + np.eye(8)
            )
        )
    )
    assert np.log(result.ci_high / result.ci_low).to_numpy() == pytest.approx(
        2 * 1.96 * std_errors
    )
