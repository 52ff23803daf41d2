"""Table and column names of the insurer's source data.

Column names keep the insurer's Spanish so that tables can be cross-referenced with the paper forms.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

VISIT_ID = "id_registro_rel"
PATIENT = "codigo_anonimizado"
SEX = "sexo"
AGE = "edad"
FACILITY_LEVEL = "nivel_eess"
SERVICE_CODE = "codigo_serv_prestacional"
SERVICE_NAME = "servicio_prestacional"
STAY_DAYS = "dias_hosp"
SYSTOLIC = "pres_art_sistolica"
DIASTOLIC = "pres_art_diastolica"
STAFF = "tipo_personal_salud"
DISPOSITION = "destino_asegurado"
VISIT_DATE = "fecha_atencion"
ADMIN_FLAG = "fecate_post_fecfed"
CAPITATED = "es_capita"
DEPARTMENT = "departamento"
PROVINCE = "provincia"
DISTRICT = "distrito"
CUTOFF = "fecha_corte"

DIAGNOSIS = "coddia"
DIAGNOSIS_TYPE = "tipo_diagnostico"
DRUG = "cod_medicamento"
DRUG_GROUP = "grupo"
DRUG_CLASS = "clase"
PROCEDURE = "cod_procedimiento"
SUPPLY = "cod_insumo"
QUANTITY = "cantidad_entregada"
COST = "valor_neto"

# Attributes of the visit itself, excluding identifiers and the submitting location.
VISIT_DETAILS = (
    SEX,
    AGE,
    FACILITY_LEVEL,
    SERVICE_CODE,
    SERVICE_NAME,
    STAY_DAYS,
    SYSTOLIC,
    DIASTOLIC,
    STAFF,
    DISPOSITION,
    VISIT_DATE,
    ADMIN_FLAG,
    CAPITATED,
)
VISIT_COLUMNS = (PATIENT, VISIT_ID, *VISIT_DETAILS)


@dataclass(frozen=True)
class Catalog:
    """A reference table of codes and their names, delivered as one worksheet."""

    kind: str
    sheet: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"{self.kind}_catalog"

    @property
    def code(self) -> str:
        return self.columns[0]

    @property
    def label(self) -> str:
        return self.columns[1]


@dataclass(frozen=True)
class Extract:
    """One of the five record types delivered as CSV files."""

    name: str
    table: str
    columns: tuple[str, ...]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"


@dataclass(frozen=True)
class LineExtract(Extract):
    """An extract of visit line items, each referencing a code in one catalog."""

    catalog: Catalog

    @property
    def code(self) -> str:
        return self.columns[1]


@dataclass(frozen=True)
class Lookup:
    """A lookup table maintained separately from the deliveries."""

    table: str
    columns: tuple[str, ...]


DRUG_CLASSES = Lookup("medication_classes", (DRUG, DRUG_GROUP, DRUG_CLASS))

DIAGNOSIS_CATALOG = Catalog("diagnosis", "diagnostico", (DIAGNOSIS, "c10_nombre"))
MEDICATION_CATALOG = Catalog(
    "medication",
    "medicamentos",
    ("cod_medicamentos", "nombre_medicamento", "presentacion"),
)
PROCEDURE_CATALOG = Catalog(
    "procedure", "procedimientos", (PROCEDURE, "nombre_procedimiento")
)
SUPPLY_CATALOG = Catalog("supply", "insumos", (SUPPLY, "nombre_insumo"))
CATALOGS = (DIAGNOSIS_CATALOG, MEDICATION_CATALOG, PROCEDURE_CATALOG, SUPPLY_CATALOG)

VISITS = Extract(
    "visits",
    "visit_forms",
    (
        VISIT_ID,
        PATIENT,
        *VISIT_DETAILS,
        DEPARTMENT,
        PROVINCE,
        DISTRICT,
        "ubigeo",
        "ultimo_mes_consumos",
        CUTOFF,
    ),
)
DIAGNOSES = LineExtract(
    "diagnoses",
    "diagnosis_lines",
    (VISIT_ID, DIAGNOSIS, DIAGNOSIS_TYPE, "ultimo_mes_consumos", CUTOFF),
    DIAGNOSIS_CATALOG,
)
MEDICATIONS = LineExtract(
    "medications",
    "medication_lines",
    (VISIT_ID, DRUG, QUANTITY, COST, CUTOFF),
    MEDICATION_CATALOG,
)
# The double "i" in the procedure code column is intentional: it matches the insurer's files.
PROCEDURES = LineExtract(
    "procedures",
    "procedure_lines",
    (VISIT_ID, "cod_procedimiiento", QUANTITY, COST, CUTOFF),
    PROCEDURE_CATALOG,
)
SUPPLIES = LineExtract(
    "supplies",
    "supply_lines",
    (VISIT_ID, SUPPLY, QUANTITY, COST, CUTOFF),
    SUPPLY_CATALOG,
)
LINE_EXTRACTS = (DIAGNOSES, MEDICATIONS, PROCEDURES, SUPPLIES)
EXTRACTS = (VISITS, *LINE_EXTRACTS)


def build_string_schema(columns: Iterable[str]) -> StructType:
    """Build a schema in which every column is a nullable string."""
    return StructType([StructField(name, StringType()) for name in columns])
