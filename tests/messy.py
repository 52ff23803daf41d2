"""Synthetic test records and files with deliberate data quality issues.

Values are sampled from small pools so that ties, duplicates and hot keys are common.
"""

import random
from datetime import date, timedelta

from cuffline.plans.records import Source
from cuffline.schema import (
    DIAGNOSES,
    DIAGNOSIS_CATALOG,
    DRUG_CLASSES,
    MEDICATIONS,
    PROCEDURES,
    SUPPLIES,
    VISITS,
)
from tests.building import make_visit_form, make_workbook

EDGE_CASE_INTEGERS = [
    None,
    "",
    " ",
    " 7\t",
    "+3",
    "007",
    "-1",
    "0",
    "999",
    "1.0",
    "٣",
    "\x001",
    "9" * 11,
]
EDGE_CASE_IDS = [
    None,
    "S/N",
    "1.02E+10",
    " 5",
    "005",
    "-5",
    "9" * 20,
    str(2**63 - 1),
    "9000000001",
]
EDGE_CASE_DATES = [
    None,
    "",
    "20240230",
    "202401",
    " 20240101",
    "00000101",
    "15821010",
    "19000101",
]
EDGE_CASE_COSTS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "4,5",
    "1d",
    ".75",
    " 1.5E2 ",
    "-2",
    "0",
    "1e-7",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a, b ",
    'say "x"',
    "two\nlines",
    "cr\r\nlf",
    "a\\",
    "\uffee",
    "😀",
]
EDGE_CASE_TEXTS += ["lone\rreturn", "\x01control\x1f", '"', "#", "null"]
CUTOFFS = [
    None,
    "",
    "20230630",
    "20231231",
    "20240131",
    "20241231",
    "20250131",
    "20250230",
    "x",
]
DAYS = [f"{date(2023, 1, 2) + timedelta(days=15 * step):%Y%m%d}" for step in range(49)]
CODES = [f"C{number:02}" for number in range(14)]
EDGE_CASE_CERTAINTIES = [None, "Definitivo", "PRESUNTIVO DEFINITIVO"]
EDGE_CASE_GROUPS = [None, "ANTIHIPERTENSIVO OCULAR"]
EDGE_CASE_CODES = [None, "", " C01", "c02", "C0.3", "...", "ZZZ"]


def make_messy_tables(seed: int = 1) -> dict[Source, list[tuple]]:
    """Generate raw tables skewed toward one patient, one visit ID and one duplicated row."""
    rng = random.Random(seed)

    def pick(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.15 else typical_values)

    def pick_visit_id():
        return pick([*range(1, 300), *[5] * 30], EDGE_CASE_IDS)

    def make_visit() -> tuple:
        return make_visit_form(
            pick_visit_id(),
            pick(
                [*(f"P{n}" for n in range(60)), *["SHARED"] * 30],
                [None, None, "", "p1", " P1"],
            ),
            pick(DAYS, EDGE_CASE_DATES),
            pick(
                [60, 119, 129, 130, 139, 140, 179, 180, 260],
                [59, 261, *EDGE_CASE_INTEGERS],
            ),
            pick(
                [30, 70, 80, 84, 85, 89, 90, 110], [29, 160, 161, *EDGE_CASE_INTEGERS]
            ),
            sexo=pick(["FEMENINO", "MASCULINO"], [None, "Femenino", " FEMENINO "]),
            edad=pick([29, 30, 50, 51, 70, 71], EDGE_CASE_INTEGERS),
            nivel_eess=pick([1, 2], EDGE_CASE_INTEGERS),
            codigo_serv_prestacional=pick(["310", "047"], [None, "47"]),
            servicio_prestacional=pick(["CONSULTA", "URGENCIA"], EDGE_CASE_TEXTS),
            dias_hosp=pick([None, None, 14, 15, 16, 365, 366], EDGE_CASE_INTEGERS),
            destino_asegurado=pick(
                ["CITADO", "ALTA", "HOSPITALIZADO"], ["fallecido", *EDGE_CASE_TEXTS]
            ),
            fecate_post_fecfed=pick(["SI", "NO"], [None, "SÍ", "si"]),
            es_capita=pick(["S", "N"], [None, "s", "SI"]),
            departamento=pick(["LIMA"], [None, "Lima", " LIMA", "JUNÍN"]),
            provincia=pick(["LIMA"], [None, "junín "]),
            distrito=pick(
                ["SAN JUAN DE MIRAFLORES", "San Juan de Miraflores"],
                [
                    None,
                    "SURCO",
                    "SAN JUAN DE MIRAFLORES (SUR)",
                    "SAN JUAN\xa0DE MIRAFLORES",
                ],
            ),
            fecha_corte=rng.choice(CUTOFFS),
        )

    def make_diagnosis() -> tuple:
        certainty = pick(["DEFINITIVO", "PRESUNTIVO"], EDGE_CASE_CERTAINTIES)
        return (
            pick_visit_id(),
            pick(CODES, EDGE_CASE_CODES),
            certainty,
            "202401",
            rng.choice(CUTOFFS),
        )

    def make_line_item() -> tuple:
        quantity = pick([1, 10, 30], EDGE_CASE_INTEGERS)
        cost = pick(["0.1", "2.505", "30"], EDGE_CASE_COSTS)
        return (
            pick_visit_id(),
            pick(CODES, EDGE_CASE_CODES),
            quantity,
            cost,
            rng.choice(CUTOFFS),
        )

    def make_catalog() -> list[tuple]:
        codes = [*CODES[:-1], *CODES[2:6], None]
        return [
            (code, pick([f"NAME {code}"], EDGE_CASE_TEXTS), rng.choice([None, ""]))
            for code in codes
        ]

    tables = {
        VISITS: [make_visit() for _ in range(700)]
        + [make_visit_form(9, "SHARED", DAYS[9], 150, 95)] * 150,
        DIAGNOSES: [make_diagnosis() for _ in range(500)],
        DIAGNOSIS_CATALOG: [
            *make_catalog(),
            ("C01", "HIPERTENSIÓN"),
            ("C07", "Hipertensión"),
        ],
    }
    for extract in (MEDICATIONS, PROCEDURES, SUPPLIES):
        tables[extract] = [make_line_item() for _ in range(600)]
        tables[extract.catalog] = make_catalog()
    tables = {
        source: rows + rng.sample(rows, len(rows) // 10)
        for source, rows in tables.items()
    }
    tables[DRUG_CLASSES] = [
        (code, pick(["ANTIHIPERTENSIVO"], EDGE_CASE_GROUPS), pick([*"ABÍZ"], [None]))
        for code in [*CODES[:10], *CODES[:4], None]
    ]
    return tables


def make_messy_deliveries() -> tuple[list[tuple], list[tuple]]:
    """Build archive rows for text files and workbooks, including malformed ones."""
    location = "LIMA,San Juan de Miraflores"
    visits_header = (
        "id registro  rel*,Codigo_Anonimizado, FECHA_ATENCION ,departamento,distrito"
    )
    files = [
        (
            "visits.csv",
            f"{visits_header}\n1,A,20240101,{location}\n2,A,20240301,{location},surplus\n3",
        ),
        (
            "visits.csv",
            '\ufeff\r\n"distrito","departamento",id_registro_rel,año\r\nx,y,4,\r\n\r\n',
        ),
        (
            "visits.csv",
            f"{visits_header}\n\n1,B,20240230,{location}\n{visits_header}\n,,,\n",
        ),
        ("visits.csv", "edad,EDAD \n1,2\n"),
        ("visits.csv", "edad,*\n1,2\n"),
        ("visits.csv", "edad,\n"),
        ("visits.csv", "edad,sexo"),
        ("visits.csv", ""),
        ("visits.csv", "\ufeff\n\r\n"),
        (
            "diagnoses.csv",
            "coddia,id_registro_rel,tipo_diagnostico\r\nI10,1,DEFINITIVO\r\nX,2\r\n",
        ),
        (
            "medications.csv",
            'id_registro_rel,cod_medicamento,"a,b"\n1,7," x, y "\n1,"",a\rb\n#2, 7 \n',
        ),
        ("Visits.csv", "edad\n1\n"),
        ("../visits.csv", "edad\n1\n"),
        ("notes.txt", "nothing to load"),
    ]
    diagnoses = [["coddia", "C10 Nombre"], ["I10", ("HIPER", "TENSIÓN")]]
    drugs = [
        ["cod_medicamentos", "nombre_medicamento", "presentacion"],
        [7, "X", "a"],
        [7, "X"],
    ]
    workbook = make_workbook({"Diagnóstico": diagnoses, "MEDICAMENTOS ": drugs})
    workbooks = [
        ("códigos.xlsx", workbook),
        ("_copy", workbook),
        ("cut.xlsx", workbook[:200]),
    ]
    return (
        [(index, index // 5, *file) for index, file in enumerate(files)],
        [(index, *file) for index, file in enumerate(workbooks)],
    )
