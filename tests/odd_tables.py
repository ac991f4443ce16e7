"""Generate small patient tables that cover edge cases.

All records and malformed files are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

from pulsefold.schema import CLINICAL_COLUMNS, CLINICAL_FEATURES
from tests.brute_force import is_held_out
from tests.helpers import write_table

HEADER = ",".join(CLINICAL_COLUMNS)
CSV_LINE = "47,0,2,118,207,0,1,163,1,0.7,2,1,7,0"
SYMBOLIC_LINE = "47.0 fem abnang 118.0 207.0 fal abn 163.0 true 0.7 flat 1.0 rev buff H"
MONTH_START = datetime(2023, 3, 1, tzinfo=UTC)

BUSY, CONSTANT, ONE_CLASS, ONLY_TEST, NEVER_COMPLETE, UNLISTED, IDLE, TINY = range(1, 9)


def _random_timestamp(rng: random.Random) -> datetime:
    return MONTH_START + rng.choice(
        [timedelta(0), -timedelta(microseconds=1), timedelta(days=rng.randrange(400))]
    )


def _random_clinical_values(rng: random.Random, gaps: float = 0.02) -> dict:
    values = {
        "age": rng.randint(30, 75),
        "sex": rng.choice([0, 1, 1, 1, 2]),
        "cp": rng.randint(0, 4),
        "trestbps": rng.choice([0, 93, 94, 200, 201, *range(110, 150, 5)]),
        "chol": rng.choice([0, -9, *range(180, 300, 7)]),
        "fbs": rng.choice([0, 1, -9, None]),
        "restecg": rng.randint(0, 3),
        "thalach": rng.choice([70, 71, 202, 203, *range(100, 190, 9)]),
        "exang": rng.randint(0, 1),
        "oldpeak": rng.choice([0.0, 0.0, 0.1, -1.5, 2.0, 2.3, -9.0]),
        "slope": rng.choice([0, 1, 2, 3, None]),
        "ca": rng.choice([0, 3, 4, None]),
        "thal": rng.choice([0, 1, 2, 3, 6, 7, None]),
    }
    values["target"] = rng.choice(
        [1, 2, 4, 7] if values["age"] + rng.gauss(0, 10) > 55 else [0, 0, 0, -9]
    )
    return {
        name: None if rng.random() < gaps else value for name, value in values.items()
    }


def _make_exams(rng: random.Random) -> list[dict]:
    test_ids = (exam_id for exam_id in count(-20) if is_held_out(exam_id, 0, "4"))
    train_ids = (exam_id for exam_id in count(-20) if not is_held_out(exam_id, 0, "4"))
    repeated_values = _random_clinical_values(rng, gaps=0)
    exams_by_site = {
        BUSY: [_random_clinical_values(rng) for _ in range(118)]
        + [repeated_values] * 40
        + [{}, {"age": 50, "thal": 3, "ca": 0}],
        CONSTANT: [
            _random_clinical_values(rng) | {"chol": 0, "oldpeak": 0.1, "ca": None}
            for _ in range(32)
        ],
        ONE_CLASS: [_random_clinical_values(rng) | {"target": 2} for _ in range(12)],
        ONLY_TEST: [_random_clinical_values(rng, gaps=0)],
        NEVER_COMPLETE: [{"age": 40}, {}],
        UNLISTED: [_random_clinical_values(rng) for _ in range(16)],
        TINY: [
            _random_clinical_values(rng, gaps=0) | {"target": i % 2} for i in range(3)
        ],
    }
    return [
        values
        | {
            "exam_id": next(test_ids if i % 4 == 0 else train_ids),
            "site_id": site_id,
            "examined_at": rng.choice([None, _random_timestamp(rng)]),
            "received_at": _random_timestamp(rng),
        }
        for site_id, exams in exams_by_site.items()
        for i, values in enumerate(exams)
    ]


def _random_person(rng: random.Random) -> dict:
    age = rng.randint(35, 70)
    systolic_bp = rng.gauss(130, 15)
    is_smoker = rng.randint(0, 1)
    values = {
        "male": rng.choice([0, 1, 1, 2]),
        "age": age,
        "education": rng.choice([1, 4, None]),
        "current_smoker": is_smoker,
        "cigs_per_day": is_smoker * rng.choice([5.0, 20.0]),
        "bp_meds": 0,
        "prevalent_stroke": int(rng.random() < 0.1),
        "prevalent_hyp": int(systolic_bp > 140),
        "diabetes": int(rng.random() < 0.1),
        "tot_chol": float(rng.randint(150, 330)),
        "sys_bp": round(systolic_bp * 2) / 2,
        "dia_bp": float(round(systolic_bp * 0.6 + rng.gauss(0, 5))),
        "bmi": round(rng.gauss(26, 4), 2),
        "heart_rate": float(rng.randint(50, 100)),
        "glucose": rng.choice([*map(float, range(70, 100)), 480.0]),
        "ten_year_chd": int(age + rng.gauss(0, 12) > 64) * rng.choice([1, 2]),
    }
    return {
        name: None if rng.random() < 0.005 else value for name, value in values.items()
    }


def _make_csv_bodies() -> list[str | None]:
    lines = [
        CSV_LINE,
        CSV_LINE,
        " 63.0 , 1 ,1.000,?, ,-9,-9.0,-09,0,-0.5,3,0,6,4 ",
        ",,,,,,,,,,,,,",
        "",
        "   ",
        "\t",
        CSV_LINE + ",",
        CSV_LINE[3:],
        HEADER,
        CSV_LINE + "\r\r",
        CSV_LINE + "\N{LINE SEPARATOR}",
        *(
            raw_age + CSV_LINE[2:]
            for raw_age in (
                "63.5",
                "63.",
                ".5",
                "+63",
                "1e2",
                "٦٣",
                "6 3",
                "\t63",
                "??",
                "-",
                '"63"',
            )
        ),
        *(
            raw_age + CSV_LINE[2:]
            for raw_age in ("999999999", "1234567890", "-0", "NaN")
        ),
    ]
    return [
        "\n".join([HEADER, *lines]) + "\n",
        "\ufeff" + "\r\n".join([HEADER.upper().replace(",", " , "), *lines]),
        f"{HEADER}\n{CSV_LINE}\n\n",
        f"{HEADER}\n{CSV_LINE}\r",
        HEADER,
        None,
        "",
        "\ufeff",
        "\n",
        f"\ufeff\ufeff{HEADER}\n{CSV_LINE}",
        f"\n{HEADER}\n{CSV_LINE}",
        f"{HEADER.replace('k', '\N{KELVIN SIGN}')}\n{CSV_LINE}",
        f"{HEADER.replace('sex', 'age')}\n{CSV_LINE}",
        f"{','.join(reversed(CLINICAL_COLUMNS))}\n{CSV_LINE}",
        f"{HEADER}\n{CSV_LINE}".replace(",", ";"),
    ]


def _make_symbolic_bodies() -> list[str | None]:
    replacements = [
        ("buff H", "sick S3"),
        ("buff H", "? ?"),
        ("buff H", "buff S1"),
        ("buff H", "sick ?"),
        ("fem", "?"),
    ]
    replacements += [
        ("fem", "woman"),
        ("47.0", "47.5"),
        ("47.0", "-9"),
        ("47.0", "?"),
        ("47.0 ", ""),
        (" ", " \t"),
    ]
    replacements += [
        ("buff H", "sic\N{KELVIN SIGN} S1"),
        (" H", " H H"),
        (" H", " H\r\r"),
    ]
    lines = [
        "% remark",
        " % remark",
        "",
        " \t",
        f"\t{SYMBOLIC_LINE} ",
        SYMBOLIC_LINE.upper(),
        SYMBOLIC_LINE,
        SYMBOLIC_LINE,
    ]
    lines += [SYMBOLIC_LINE.replace(old, new) for old, new in replacements]
    return ["\n".join(lines), "\r\n".join(lines) + "\r\n", None, ""]


def _make_archive_bodies() -> list[str | None]:
    def make_record(overrides: dict[int, str] | None = None) -> str:
        tokens = {position: str(position % 7) for position in range(1, 76)} | (
            overrides or {}
        )
        return "".join(
            token + ("\r\n" if position % 8 == 0 else " \t")
            for position, token in tokens.items()
        )

    record_overrides = [
        {},
        {3: "-9.0", 40: "1.5", 4: "1.0"},
        {3: "63.5"},
        {5: "0.25"},
        {9: ""},
        {9: "see notes"},
        {9: "rename"},
    ]
    return [
        "".join(f"{make_record(overrides)}name\n" for overrides in record_overrides)
        + make_record()[:40],
        f" name name {make_record()}name",
        f"{make_record()}{make_record()}name {make_record()}NAME {make_record()}name {make_record()}name\n{make_record()}",
        None,
        "",
    ]


def make_delivery_log(bodies: list[str | None]) -> list[dict]:
    """Return one delivery record per file body, plus duplicates of the first two."""
    deliveries = [
        {
            "file_id": file_id,
            "site_id": file_id % 2,
            "file_name": f"f{file_id}",
            "delivered_at": MONTH_START,
            "body": body,
        }
        for file_id, body in enumerate(bodies)
    ]
    return deliveries + deliveries[:2]


def _make_redeliveries() -> list[dict]:
    deliveries = [
        (100, "tied", 0, f"{HEADER}\n{CSV_LINE}"),
        (101, "tied", 0, f"{HEADER}\n{CSV_LINE}\n{CSV_LINE}"),
        (102, "withdrawn", 1, None),
        (103, "withdrawn", 0, f"{HEADER}\n{CSV_LINE}"),
        (104, "Withdrawn", 0, f"{HEADER}\n{CSV_LINE}"),
    ]
    return [
        {
            "file_id": file_id,
            "site_id": 5,
            "file_name": name,
            "delivered_at": MONTH_START + timedelta(day_offset),
            "body": body,
        }
        for file_id, name, day_offset, body in deliveries
    ]


def _make_assessments(rng: random.Random, exam_ids: list[int]) -> list[dict]:
    calculators = {
        "smooth": rng.random,
        "Smooth": lambda: rng.choice([0.0, 0.5, 1.0, None]),
        "flat": lambda: 0.5,
        "flat too": lambda: 0.2,
    }
    predictions = [
        (name, rng.choice(["train", "test"]), score_fn())
        for name, score_fn in calculators.items()
        for _ in range(80)
    ]
    predictions += [
        ("once", "test", 0.9),
        ("trained only", "train", 0.1),
        ("broken", "test", None),
    ]
    rows = [
        {
            "assessment_id": i,
            "exam_id": (
                exam_ids[130]
                if i % 3 == 0 or i >= 320
                else rng.choice([*exam_ids, 10**9])
            ),
            "calculator": name,
            "phase": phase,
            "probability": probability,
            "assessed_at": _random_timestamp(rng),
        }
        for i, (name, phase, probability) in enumerate(predictions)
    ]
    return rows + rows[:30]


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all patient tables to ``data_dir``."""
    rng = random.Random(7)
    exams = _make_exams(rng)
    people = [_random_person(rng) for _ in range(260)]
    visits = [
        {
            name: value
            for name, value in _random_clinical_values(rng).items()
            if name in CLINICAL_FEATURES
        }
        | {
            "visit_id": visit_id,
            "patient_id": rng.choice([None, 0, 0, 0, rng.randrange(20)]),
            "site_id": rng.choice([BUSY, BUSY, CONSTANT, UNLISTED]),
            "measured_at": rng.choice([None, _random_timestamp(rng)]),
            "received_at": _random_timestamp(rng),
        }
        for visit_id in range(90)
    ]
    tables = {
        "exams": exams,
        "sites": [
            {
                "site_id": site_id,
                "site_name": f"Klinik Süd, {site_id}",
                "zero_is_missing": site_id == BUSY,
            }
            for site_id in range(1, 9)
            if site_id != UNLISTED
        ],
        "codebook": [
            {"column_name": name, "code": code, "meaning": f" {name} ≤ {code}"}
            for name in (
                "sex",
                "cp",
                "CP",
                "fbs",
                "restecg",
                "exang",
                "slope",
                "ca",
                "target",
            )
            for code in (0, 1)
        ],
        "site_files": make_delivery_log(_make_csv_bodies()) + _make_redeliveries(),
        "symbolic_files": make_delivery_log(_make_symbolic_bodies()),
        "archive_files": make_delivery_log(_make_archive_bodies()),
        "recoded_exams": [
            _random_clinical_values(rng, gaps=0.005)
            | {"record_id": record_id, "exang": 1}
            for record_id in range(400)
        ],
        "followups": [
            person | {"person_id": person_id}
            for person_id, person in enumerate(people + people[:12] * 7)
        ],
        "intake": visits + visits[:10] + visits[:1] * 40,
        "scorecards": [
            {
                "site_id": site_id,
                "revision": revision,
                "intercept": rng.uniform(-1, 1),
                "centers": [55.0, 0.5, 3.0, 130.0, 230.0, 1.0, 140.0, 0.5, 1.0],
                "spreads": [9.0, 0.0, 1.0, 18.0, 60.0, 1.0, 25.0, 0.5, 1.0],
                "weights": [rng.uniform(-1, 1) for _ in range(9)],
            }
            for site_id in (BUSY, CONSTANT, NEVER_COMPLETE, IDLE)
            for revision in (10, 2)
        ],
        "assessments": _make_assessments(rng, [exam["exam_id"] for exam in exams]),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rng.sample(rows, len(rows)))
