"""Builders for raw test records. All patients, readings and malformed cells are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardline.sources.raw import RAW_COLUMNS, SCHEMAS

WEIGHT = "226512"
CREATININE = "50912"
URINE = "226559"
HEART_RATE = "220045"
PRESSURE = "220052"
UREA = "51006"
# Two days before daylight saving time starts in the test time zone.
START = datetime(2150, 3, 6)

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}


def at(hours: float, microseconds: int = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(hours=hours, microseconds=microseconds)


def format_timestamp(time: datetime | None) -> str | None:
    return time and f"{time.isoformat()}Z"


def make_reference(resource_type: str, resource_id: str | None) -> str | None:
    return (
        None
        if resource_id is None
        else f"{{'reference': '{resource_type}/{resource_id}'}}"
    )


def make_concept(code: str, system: str = "items") -> str:
    return f"{{'coding': [{{'system': 'urn:example:{system}', 'code': '{code}'}}]}}"


def patient(
    patient_id: str,
    gender: str | None = "F",
    born: str | None = "2080-12-31",
    **overrides,
) -> dict:
    return {"id": patient_id, "gender": gender, "birthdate": born, **overrides}


def encounter(
    stay_id: str,
    patient_id: str | None,
    start: datetime | None,
    end: datetime | None,
    **overrides,
) -> dict:
    period = str({"start": format_timestamp(start), "end": format_timestamp(end)})
    return {
        "id": stay_id,
        "subject": make_reference("Patient", patient_id),
        "period": period,
        **overrides,
    }


def reading(
    item_code: str,
    time: datetime | None,
    value: object,
    stay: str | None = None,
    who: str | None = "p1",
    **overrides,
) -> dict:
    return {
        "id": "r",
        "subject": make_reference("Patient", who),
        "encounter": make_reference("Encounter", stay),
        "effectivedatetime": format_timestamp(time),
        "valuequantity": f"{{'value': {value}}}",
        "code": make_concept(item_code),
        **overrides,
    }


def condition(
    patient_id: str | None, system: str, code: str, recorded_at: datetime | None = None
) -> dict:
    subject = make_reference("Patient", patient_id)
    return {
        "id": "d",
        "subject": subject,
        "code": make_concept(code, system),
        "recordeddate": format_timestamp(recorded_at),
    }


def write_table(path: Path, table: str, records: Sequence[dict]) -> None:
    """Write records as one Parquet file with the schema of a raw table."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_csv(path: Path, rows: Iterable[Sequence[str | None]]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(rows)


def to_csv_rows(table: str, records: Sequence[dict]) -> list[Sequence[str | None]]:
    """Return the header and data rows for a raw table's CSV extract."""
    return [
        RAW_COLUMNS[table],
        *([record.get(name) for name in RAW_COLUMNS[table]] for record in records),
    ]


def write_extracts(folder: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    for table, records in tables.items():
        write_csv(folder / f"{table}.csv", to_csv_rows(table, records))
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with a high rate of edge cases.

    Timestamps lie on a coarse grid with one microsecond of jitter, so readings often tie or fall on a window
    boundary. IDs may be null, empty or unknown, stays overlap, rows are duplicated, and the data is skewed so
    that one patient has about a third of the rows.
    """
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    _VALUES = {
        WEIGHT: [0, 50, 80, 80, 100, -5, 500],
        CREATININE: [
            0,
            -0.0,
            -1,
            0.8,
            0.9,
            1,
            1,
            1,
            1,
            1.1,
            1.1,
            1.2,
            1.5,
            2,
            3,
            4,
            30,
        ],
        URINE: [0, 0, 10, 60, 120, 150, 240, 300, 300, 600, 900, -10],
        HEART_RATE: [60, 80, 120, 0, 900],
        PRESSURE: [50, 64.5, 65, 90],
        UREA: [10, 20, 45],
    }
    _DIAGNOSES = "5859 25000 4280 4019 0389 5715 995.91 99591 N183 n183 E119 E129 I509 I10 I16 A419 K746 R65.2".split()
    _FIELDS = ["", "7", "-12", "007", "1.5e3", "TRUE", " 1", "2150-02-28", "2150-02-30"]
    _FIELDS += ['"a,""b"""', 'a"b\\', '"open', '"x"y', '""']

    def tables(self) -> dict[str, list[dict]]:
        self.people = [f"p{i}" for i in range(24)] + ["007", "7", "é"]
        stay_hours = [0, 6, 24, 30, 72, 72, 120, 240, -12]
        self.stays = [
            (f"s{i}", self.person(), self.moment(0, 900, 6), self.choice(stay_hours))
            for i in range(48)
        ]
        return {
            "patients": [self.patient(patient_id) for patient_id in self.people],
            "encounters": [self.encounter(*stay) for stay in self.stays],
            "conditions": self.repeated(self.condition, 150),
            "chartevents": self.repeated(
                lambda: self.reading([WEIGHT, *[HEART_RATE, PRESSURE] * 4, UREA]), 1200
            ),
            "labevents": self.repeated(
                lambda: self.reading([CREATININE, CREATININE, UREA], unnamed=0.7), 400
            ),
            "outputevents": self.repeated(lambda: self.reading([URINE]), 900),
            "medications": self.repeated(self.medication, 250),
            "extract_lines": [
                line for i in range(24) for line in self.extract(f"site{i}.csv")
            ],
            "item_rules": [
                dict(
                    rule_id=5,
                    item_code=HEART_RATE,
                    measure="pulse",
                    unit="a",
                    min_value=60,
                    max_value=120,
                ),
                dict(rule_id=6, item_code=HEART_RATE, measure="shadowed"),
                dict(rule_id=1, item_code="L7", measure="local", max_value=1),
                dict(
                    rule_id=9, item_code=CREATININE, measure="creatinine", min_value=0
                ),
            ],
            "diagnosis_rules": [
                {
                    "rule_id": rule_id,
                    "family": family,
                    "system_suffix": suffix,
                    "code_prefix": prefix,
                }
                for rule_id, (family, suffix, prefix) in enumerate(
                    [
                        ("heart", "icd10", "I"),
                        ("heart", "10", "I5"),
                        ("heart", "icd9", "4"),
                        ("any", "icd9", ""),
                        ("sugar", "icd10", "E1"),
                        ("sugar", "icd10", "E1"),
                        ("dots", "", "995."),
                        ("none", "icd9", "%"),
                    ]
                )
            ],
        }

    def sometimes(
        self, value: object, *alternatives: object, share: float = 0.04
    ) -> object:
        return self.choice(alternatives or [None]) if self.random() < share else value

    def repeated(self, make_row, count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def person(self) -> str | None:
        return self.sometimes(
            self.sometimes(self.choice(self.people), "p0", share=0.3),
            None,
            "",
            "ghost",
            share=0.12,
        )

    def moment(self, min_hour: int, max_hour: int, step: int) -> datetime:
        return at(
            self.randrange(min_hour, max_hour + 1, step),
            self.sometimes(0, 1, -1, share=0.1),
        )

    def during(self, start: datetime, hours: int) -> datetime:
        lookback_hours = self.sometimes(0, 24, 168, 174, share=0.15)
        return start + (
            self.moment(0, abs(hours) + 6, self.choice([2, 6])) - at(lookback_hours)
        )

    def written(self, time: datetime) -> str | None:
        local_time = time.replace(tzinfo=timezone.utc).astimezone(
            timezone(timedelta(minutes=self.choice([-300, 330])))
        )
        text = self.choice(
            [format_timestamp(time), local_time.isoformat(), f" {time} "]
        )
        return self.sometimes(text, None, "unknown", "2150-02-30", str(time.date()))

    def patient(self, patient_id: str) -> dict:
        linked_ids = [
            self.choice([*self.people, "ghost"])
            for _ in range(self.choice([0, 0, 1, 2]))
        ]
        links = [
            {"other": {"reference": f"Patient/{linked_id}"}} for linked_id in linked_ids
        ]
        birth_date = self.sometimes(f"{self.randrange(2060, 2156)}-06-01", share=0.1)
        deceased_at = self.sometimes(
            None, format_timestamp(self.moment(0, 1500, 6)), share=0.4
        )
        gender = self.choice(["F", "F", "M", "M", "f ", None])
        return patient(
            patient_id,
            gender,
            birth_date,
            link=str(links),
            deceaseddatetime=deceased_at,
        )

    def encounter(
        self, stay_id: str, who: str | None, start: datetime, hours: int
    ) -> dict:
        location = make_reference("Location", self.choice(["a", "b", None]))
        end = start + timedelta(hours=hours)
        return encounter(
            stay_id, who, self.sometimes(start), self.sometimes(end), location=location
        )

    def condition(self) -> dict:
        code = self.choice(self._DIAGNOSES)
        system = self.sometimes(
            "icd9" if code[0].isdigit() else "icd10",
            "icd9",
            "ICD10",
            "icd10cm",
            share=0.15,
        )
        record = condition(
            self.person(), system, code, self.sometimes(self.choice(self.stays)[2])
        )
        return {**record, "code": self.sometimes(record["code"])}

    def reading(self, item_codes: list[str], unnamed: float = 0.1) -> dict:
        stay_id, patient_id, start, hours = self.choice(self.stays)
        item_code = self.choice(item_codes)
        time = self.during(start, hours)
        value = self.sometimes(
            self.choice(self._VALUES[item_code]), None, "nan", "'7'", "1..5", "1e999"
        )
        multi_code_concept = (
            f"{{'coding': [{{'code': 'L7'}}, {{'code': {item_code}}}]}}"
        )
        return {
            "id": f"r{self.randrange(300)}",
            "subject": make_reference(
                "Patient", self.sometimes(patient_id, self.person())
            ),
            "encounter": make_reference(
                "Encounter",
                self.sometimes(self.sometimes(stay_id, "", "nowhere"), share=unnamed),
            ),
            "effectivedatetime": self.written(time),
            "valuequantity": self.sometimes(
                f"{{'value': {value}, 'unit': '{self.choice(['a', 'a', 'A', ''])}'}}"
            ),
            "code": self.sometimes(
                make_concept(item_code),
                None,
                make_concept(f"1{item_code}"),
                multi_code_concept,
                make_concept("999"),
                share=0.1,
            ),
            "issued": self.written(
                time + timedelta(minutes=self.choice([-5, 0, 7, 30, 1440, 1441, 9000]))
            ),
            "status": self.choice(
                ["final", "final", "corrected", "entered-in-error", None]
            ),
            "valuestring": self.choice([None, None, "", "  ", "NULL", 'a "b",\nc\\']),
        }

    def medication(self) -> dict:
        stay_id, patient_id, start, hours = self.choice(self.stays)
        time = self.during(start, min(hours, 30))
        period = {
            "start": self.written(time),
            "end": self.written(
                time + timedelta(hours=self.choice([0, 6, 18, 60, -2]))
            ),
        }
        return {
            "id": f"m{self.randrange(200)}",
            "subject": make_reference("Patient", patient_id),
            "context": make_reference(
                "Encounter", self.sometimes(stay_id, None, "", "nowhere")
            ),
            "effectivedatetime": self.written(time),
            "effectiveperiod": self.choice([None, str(period)]),
            "medicationcodeableconcept": self.sometimes(
                make_concept(self.choice("ABC"))
            ),
            "dosage": self.sometimes(
                str(
                    {
                        "dose": {
                            "value": self.choice([0, 100, 750]),
                            "unit": self.choice(["mL", "ml", "mg"]),
                        }
                    }
                )
            ),
        }

    def extract(self, file_name: str) -> list[dict]:
        column_names = self.sample(
            ["id", "ID", '"Subject"', "code", "extra", "valueQuantity"], k=3
        )
        header = (
            self.sometimes("", "\ufeff", share=0.3)
            + ",".join(column_names)
            + self.sometimes("", ',"open', share=0.1)
        )
        column_values = [self.sample(self._FIELDS, k=2) for _ in column_names]
        records = [
            ",".join(map(self.choice, column_values)) for _ in range(self.randrange(8))
        ]
        lines = [
            header,
            *(
                self.sometimes(record, "", header, f"{record},", "1", share=0.2)
                for record in records
            ),
        ]
        return [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 3)
        ]
