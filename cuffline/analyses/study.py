"""Registry of cohort analyses, computed from the warehouse layers written by a pipeline run."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from cuffline.analyses import (
    costs,
    diagnoses,
    follow_up,
    medication,
    population,
    pressure,
    profiles,
    utilization,
)
from cuffline.plans.records import Records
from cuffline.plans.runs import CONSOLIDATED
from cuffline.session import run_concurrently
from cuffline.sources.warehouse import Warehouse

RESULT_PREFIX = "analysis_"


class WarehouseLayers:
    """Lazily loaded silver tables and consolidated visits from a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.records = Records.from_silver(warehouse)
        self._consolidated = warehouse.table(CONSOLIDATED)

    @property
    def visits(self) -> DataFrame:
        return self.records.visits

    @property
    def consolidated(self) -> DataFrame:
        return self._consolidated.read()


Analysis = Callable[[WarehouseLayers], DataFrame]

STUDY_ANALYSES: Mapping[str, Analysis] = {
    "hypertension_visits": lambda layers: population.hypertension_visits(
        layers.consolidated
    ),
    "bp_by_age_band": lambda layers: population.pressure_by_age_band(
        layers.consolidated
    ),
    "age_sex_distribution": lambda layers: population.visits_by_age_and_sex(
        layers.visits
    ),
    "bp_levels": lambda layers: population.pressure_levels(layers.visits),
    "monthly_trend": lambda layers: population.monthly_trend(layers.visits),
    "top_medications": lambda layers: medication.top_drugs(layers.records),
    "treatment_costs": lambda layers: costs.treatment_costs(layers.consolidated),
    "drug_combinations": lambda layers: medication.drug_pairs(layers.records),
    "hospital_stay_summary": lambda layers: utilization.hospital_stays(layers.visits),
    "associated_procedures": lambda layers: utilization.procedures_by_diagnosis(
        layers.records, layers.consolidated
    ),
    "disposition_mix": lambda layers: utilization.dispositions(layers.visits),
    "comorbidities": lambda layers: diagnoses.prevalences(layers.records),
    "diagnosis_type_mix": lambda layers: diagnoses.diagnosis_type_counts(
        layers.records
    ),
}
ANALYSES: Mapping[str, Analysis] = {
    **STUDY_ANALYSES,
    "bp_carry_forward": lambda layers: pressure.forward_fill_readings(layers.visits),
    "rolling_bp_features": lambda layers: pressure.rolling_features(layers.visits),
    "bp_class_transitions": lambda layers: pressure.level_transitions(layers.visits),
    "patient_bp_trend": lambda layers: pressure.patient_trends(layers.visits),
    "time_to_bp_control": lambda layers: pressure.time_to_control(layers.visits),
    "care_episodes": lambda layers: utilization.care_episodes(layers.visits),
    "readmissions_30d": lambda layers: utilization.readmissions(layers.visits),
    "cohort_retention": lambda layers: utilization.retention(layers.visits),
    "care_cascade": lambda layers: follow_up.care_cascade(layers.records),
    "frequent_drug_sets": lambda layers: medication.frequent_drug_sets(layers.records),
    "medication_coverage": lambda layers: medication.proportion_of_days_covered(
        layers.records
    ),
    "regimen_changes": lambda layers: medication.regimen_changes(layers.records),
    "bp_change_after_drug_start": lambda layers: medication.pressure_after_start(
        layers.records
    ),
    "diagnosis_confirmation_delay": lambda layers: diagnoses.confirmation_delays(
        layers.records
    ),
    "comorbidity_pairs": lambda layers: diagnoses.comorbidity_pairs(layers.records),
    "cost_concentration": lambda layers: costs.cost_concentration(layers.records),
    "patient_profile": lambda layers: profiles.patient_profiles(layers.records),
}


def store_analyses(
    warehouse: Warehouse, names: Iterable[str] = STUDY_ANALYSES
) -> dict[str, DataFrame]:
    """Run each named analysis, overwrite its `analysis_<name>` table and read it back."""
    layers, names = WarehouseLayers(warehouse), list(dict.fromkeys(names))

    def write_analysis(name: str) -> DataFrame:
        return warehouse.table(RESULT_PREFIX + name).replace(ANALYSES[name](layers))

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, [partial(write_analysis, n) for n in names]
            ),
        )
    )
