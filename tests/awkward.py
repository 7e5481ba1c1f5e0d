"""Generate small edge-case tables with ties, nulls, orphaned foreign keys, boundary strings and one hot key each.

All data is synthetic, including the malformed payloads and identifiers.
"""

import json
from datetime import timedelta
from random import Random

from carerota import model
from carerota.defaults import UNIDENTIFIED_PATIENT_ID
from tests.support import SourceFolder, day, uid

_TIMES = [
    "2023-01-31 00:00:00",
    "2023-03-01 23:59:59.999999",
    "2023-03-12 02:30:00",
    "2023-08-31 10:00:00",
    "2023-08-31 10:00:00.000001",
    "2023-09-01 10:00:00",
    "2023-09-01 10:00:01",
    "2023-11-05 01:30:00",
    "2024-02-29 10:00:00",
    "2024-02-29 10:00:01",
    "2024-03-01 00:00:00",
    "2025-03-15 08:00:00",
    None,
]
_DAYS = [str(day("2025-11-25") + timedelta(offset)) for offset in range(0, 45, 2)]
_EDGE_CASE_DAYS = [
    "1900-01-01",
    "2024-01-31",
    "2024-02-29",
    "2027-12-31",
    "2028-01-01",
    None,
    None,
]
_INSTANTS = [
    "2025-11-30 23:59:59",
    "2025-12-01 00:00:00",
    "2025-12-01 01:00:00",
    "2025-12-01 01:00:00.000001",
]
_NAMES = [
    "Ada",
    "ada",
    " Ada",
    "",
    "é" * 255 + "  ",
    "😀" * 255,
    "～",
    *["Bo"] * 12,
    "x" * 255 + "\t",
    None,
]
_VALUES = [
    "99",
    "140",
    "120/80",
    " -3.5 x",
    "36,8",
    "7.",
    "<5",
    "1e3",
    "7\n",
    "７２",
    "1" * 16,
    "",
    "😀",
    "～",
    None,
]
_DOSAGES = [
    "5mg once daily",
    " 2.5 MG Twice Daily ",
    "5  mg once daily",
    "5mg once daily\n",
    "5mg twıce daily",
    None,
]
_STATUSES = [*["Not Started", "In Progress", "Completed"] * 3, "completed", "", None]
_CADENCES = [*["none", "daily", "weekly", "monthly"] * 3, "Daily", "yearly", None]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "[{}]",
    "5",
    '{"name": "cut',
    "{} x",
    "{}{}",
    "{'name': 'x'}",
    "{},1]",
]


def populate_tables(folder: SourceFolder, seed: int) -> None:
    """Populate all twelve source tables with edge-case rows."""
    generator = _EdgeCaseGenerator(folder, Random(seed))
    generator.fill_clinical()
    generator.fill_tasks()
    generator.fill_feeds()


class _EdgeCaseGenerator:
    def __init__(self, folder: SourceFolder, random: Random):
        self.folder = folder
        self.random = random
        self.pick = random.choice
        self.patients = [
            UNIDENTIFIED_PATIENT_ID,
            *map(uid, range(100, 160)),
            uid(0xABC).upper(),
            uid(7) + "\n",
        ]
        self.practitioners = [*map(uid, range(200, 260)), "locum"]
        self.encounters = [*map(uid, range(1000, 1200)), ""]
        self.people = [2, 3, 1, *range(5, 20, 2)]
        self.tasks = list(range(1, 80, 2))
        self.occurrences = list(range(1, 600, 2))

    def key(self, ids: list, unknown_id: object) -> object:
        """Sample a skewed foreign key: the first id a third of the time, and occasionally null or ``unknown_id``."""
        return self.random.choices(
            [ids[0], self.pick(ids), unknown_id, None], [33, 57, 5, 5]
        )[0]

    def patient(self) -> str | None:
        return self.key(self.patients, uid(0xABC))

    def practitioner(self) -> str | None:
        return self.key(self.practitioners, uid(9))

    def date(self) -> str | None:
        return self.pick(_DAYS if self.random.random() < 0.85 else _EDGE_CASE_DAYS)

    def add(self, table: model.Table, rows: list[tuple]) -> None:
        if table.redelivered:
            rows = (
                rows
                + self.random.choices(rows, k=len(rows) // 5)
                + rows[:1] * (len(rows) // 2)
            )
        self.random.shuffle(rows)
        for part in range(3):
            self.folder.add(table, " ".join(table.columns), rows[part::3])

    def fill_clinical(self) -> None:
        pick = self.pick
        active_flags = [True, True, False, None]
        contacts = [
            "a@x.example",
            "A@X.example ",
            "É@x.example",
            "é@x.example",
            " ",
            None,
        ]
        statuses = [
            *["planned", "in-progress", "finished", "cancelled"] * 3,
            "Finished",
            "s" * 51,
            None,
        ]
        genders = ["Other", "Female" + " " * 9, "Male", "Unspecified", None]
        birth_dates = ["1950-01-01", "1990-05-05", None]

        def generate_identifier() -> str | None:
            number = self.random.randrange(90)
            return pick([*[f"R-{number}"] * 9, f" r-{number}", "", None])

        self.add(
            model.PATIENT,
            [
                (
                    key,
                    generate_identifier(),
                    pick(_NAMES),
                    pick(genders),
                    pick(birth_dates),
                    "1 Road\nTown ",
                    pick(contacts),
                    pick(active_flags),
                    pick(_TIMES),
                )
                for key in self.patients
            ],
        )
        self.add(
            model.PRACTITIONER,
            [
                (
                    key,
                    generate_identifier(),
                    pick(_NAMES),
                    pick(["Skin", "skin", "", None]),
                    None,
                    pick(active_flags),
                    pick(_TIMES),
                )
                for key in self.practitioners
            ],
        )
        self.add(
            model.ENCOUNTER,
            [
                (
                    key,
                    self.patient(),
                    self.practitioner(),
                    pick(statuses),
                    pick(_TIMES),
                    pick(["r" * 40_000, "", None]),
                    pick(_TIMES),
                )
                for key in self.encounters
            ],
        )
        self.add(
            model.OBSERVATION,
            [
                (
                    uid(number),
                    self.patient(),
                    self.key(self.encounters, uid(9)),
                    pick(_NAMES),
                    pick(_VALUES),
                    pick(["°C", "", None, None, "u" * 51]),
                    pick(_TIMES),
                )
                for number in range(1000, 1300)
            ],
        )
        self.add(
            model.MEDICATION_REQUEST,
            [
                (
                    uid(self.random.randrange(1000, 1400)),
                    self.patient(),
                    self.practitioner(),
                    pick(_NAMES),
                    pick(_DOSAGES),
                    pick(statuses),
                    pick(_TIMES),
                )
                for _ in range(150)
            ],
        )

    def fill_tasks(self) -> None:
        pick = self.pick
        recurrence_counts = [-1, 0, 1, 2, 3, 5, 40, None]
        titles = [*["Count shelf stock"] * 8, "count shelf stock", "t" * 256, None]
        start_dates = [*_DAYS, *_EDGE_CASE_DAYS[1:]]
        self.add(
            model.PERSON, [(key, pick(_NAMES), pick(_INSTANTS)) for key in self.people]
        )
        self.add(
            model.TASK,
            [
                (
                    key,
                    pick(titles),
                    None,
                    pick(start_dates),
                    pick(_CADENCES),
                    pick(recurrence_counts),
                    pick([None, None, self.date()]),
                    None,
                )
                for key in self.tasks
            ],
        )
        self.add(
            model.TASK_ASSIGNMENT,
            [
                (
                    key,
                    self.key(self.tasks, 900),
                    self.key(self.people, 900),
                    self.date(),
                    self.date(),
                )
                for key in range(1, 500, 2)
            ],
        )
        self.add(
            model.TASK_OCCURRENCE,
            [
                (
                    key,
                    self.key(self.tasks, 900),
                    self.date(),
                    pick(_STATUSES),
                    pick([None, None, self.key(self.people[:6], 900)]),
                    pick([*_INSTANTS, None]),
                )
                for key in self.occurrences
            ],
        )

    def fill_feeds(self) -> None:
        pick = self.pick
        self.add(
            model.OCCURRENCE_UPDATE,
            [
                (
                    key,
                    self.key(self.occurrences[:80], 900),
                    pick(_STATUSES),
                    pick([None, self.key(self.people, 900)]),
                    pick(_INSTANTS),
                    pick(_INSTANTS),
                )
                for key in range(300)
            ],
        )
        target_ids = (
            self.tasks[1:] + [900],
            self.people + [900],
            self.patients,
            self.practitioners,
            self.encounters,
        )
        self.add(
            model.DELETE_REQUEST,
            [
                (
                    key,
                    *(pick([None, None, pick(ids)]) for ids in target_ids),
                    _INSTANTS[0],
                )
                for key in range(45)
            ]
            + [(99, 900, 900, uid(0xABC), uid(9), uid(9), _INSTANTS[0])],
        )
        table_names = [*["patient", "encounter", "task"] * 9, "Patient", None]
        self.add(
            model.INSERT_REQUEST,
            [
                (key, pick(table_names), self.payload(), _INSTANTS[0])
                for key in range(400)
            ],
        )

    def payload(self) -> str | None:
        """Generate a JSON payload with fields for all three tables: mostly valid, sometimes missing, null or mistyped."""
        if self.random.random() < 0.1:
            return self.pick(_MALFORMED_PAYLOADS)
        invalid_dates = ["2023-02-29", "2023-2-3", "2023-02-03 00:00:00", 20230203]
        invalid_timestamps = [
            "2023-01-01",
            "2023-01-01T10:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 10:00:00.5",
        ]
        fields = {
            "id": ([*map(uid, range(1190, 1215)), "x"], [7, True]),
            "identifier": ([f"R-{number}" for number in range(0, 130, 5)], [5]),
            "name": (_NAMES, [["Bo"], {"first": "Bo"}]),
            "birth_date": (["1980-02-29"], invalid_dates),
            "active": ([True, False], ["true", 1]),
            "created_at": (["2023-03-12 02:30:00"], invalid_timestamps),
            "patient_id": ([self.patient()], [1]),
            "practitioner_id": ([self.practitioner()], [1]),
            "status": (["planned", "", "s" * 50 + " ", "finished", "s" * 51], [False]),
            "encounter_date": (["2024-02-29 23:59:59"], invalid_timestamps),
            "title": (["Sweep", "null", '"quoted"', "t" * 256], [1.5]),
            "start_date": (["2027-01-31", "2027-12-20", "2028-01-01"], invalid_dates),
            "recurrence": (_CADENCES, [0]),
            "recurrence_count": ([-1, 0, 3, 2**31 - 1], [2**31, 2.5, "3"]),
            "recurrence_end_date": (["2027-02-28", "2030-01-01"], invalid_dates),
        }
        body = {"Active": "ignored", "sender": {"active": False, "created_at": 1}}
        for name, (well_typed, mistyped) in fields.items():
            if self.random.random() < (0.4 if name == "id" else 0.85):
                body[name] = self.pick(
                    self.random.choices([well_typed, [None], mistyped], [92, 5, 3])[0]
                )
        return json.dumps(
            body, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
