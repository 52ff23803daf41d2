"""Check analyses that cannot be expressed in plain SQL against brute-force implementations."""

import math
from collections import Counter, defaultdict

import pytest

from cuffline.analyses import jobs
from tests.by_hand import solve_pagerank
from tests.comparing import assert_same_rows, run_reference_sql, collect_rows


@pytest.fixture(params=["large_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_patient_estimates_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for visit in run_reference_sql(data_dir, "typed_visit_forms").to_pylist():
        if visit["departamento"] is not None and visit["fecha_atencion"]:
            department = visit["departamento"]
            month = visit["fecha_atencion"].replace(day=1)
            for key in [
                (department, month),
                (department, None),
                (None, month),
                (None, None),
            ]:
                groups[key].append(visit["codigo_anonimizado"])

    actual = collect_rows(jobs.approx_distinct_patients(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual], [(*key, len(v)) for key, v in groups.items()]
    )
    for department, month, _, estimate in actual:
        exact = len(set(groups[department, month]) - {None})
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for visit in run_reference_sql(data_dir, "rated_visit_forms").to_pylist():
        if visit["is_valid"]:
            sex, age_band = visit["sexo"], visit["grupo_edad"]
            groups[sex, age_band, "systolic"].append(visit["pres_art_sistolica"])
            groups[sex, age_band, "diastolic"].append(visit["pres_art_diastolica"])

    actual = collect_rows(jobs.approx_bp_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in actual], [(*key, len(v)) for key, v in groups.items()]
    )
    for row in actual:
        values, n = sorted(groups[row[:3]]), row[3]
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[4:]):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            assert estimate in values[min_rank - 1 : math.ceil((quantile + 0.005) * n)]


def test_common_regimens_match_exact_counts(spark, data_dir):
    drugs_by_visit = defaultdict(set)
    for visit_id, code, *_ in collect_rows(
        run_reference_sql(data_dir, "silver_medications")
    ):
        if visit_id is not None and code is not None:
            drugs_by_visit[visit_id].add(code)
    counts = Counter("|".join(sorted(codes)) for codes in drugs_by_visit.values())
    expected = [
        item for item in counts.items() if item[1] >= 0.0015 * len(drugs_by_visit)
    ]
    assert_same_rows(jobs.approx_common_regimens(spark, data_dir), expected)


def test_frequent_drug_sets_match_visit_set_intersections(spark, data_dir):
    visits_by_drug = defaultdict(set)
    for visit_id, code in collect_rows(
        run_reference_sql(data_dir, "cohort_visit_drugs")
    ):
        visits_by_drug[code].add(visit_id)
    baskets = set().union(*visits_by_drug.values())

    def mine_itemsets(prefix: list[str], visit_ids: set, candidates: list[str]):
        intersections = {code: visit_ids & visits_by_drug[code] for code in candidates}
        frequent = [
            code
            for code in candidates
            if len(intersections[code]) >= max(5, len(baskets) / 1000)
        ]
        for index, code in enumerate(frequent):
            if prefix:
                count = len(intersections[code])
                yield "|".join([*prefix, code]), len(prefix) + 1, count, count / len(
                    baskets
                )
            yield from mine_itemsets(
                [*prefix, code], intersections[code], frequent[index + 1 :]
            )

    expected = list(mine_itemsets([], baskets, sorted(visits_by_drug)))
    assert expected
    assert_same_rows(jobs.frequent_drug_sets(spark, data_dir), expected)


def test_centrality_matches_reference_pagerank(spark, sample_dir):
    edges = [
        pair[:3]
        for pair in collect_rows(run_reference_sql(sample_dir, "comorbidity_pairs"))
    ]
    actual = collect_rows(jobs.comorbidity_centrality(spark, sample_dir))
    scores = {code: score for code, _, score in actual}
    assert scores == pytest.approx(solve_pagerank(edges), rel=1e-8)
    for code, weighted_degree, _ in actual:
        assert weighted_degree == sum(
            weight for a, b, weight in edges if code in (a, b)
        )
