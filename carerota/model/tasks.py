"""Task table definitions. Primary keys are serial IDs, and timestamps are instants read in UTC."""

from datetime import date

from carerota.model.spec import (
    BIGINT,
    DATE,
    TIMESTAMP,
    INT,
    TEXT,
    Field,
    Generated,
    Table,
    UniqueKey,
)

# Allowed values for a task's cadence and an occurrence's status.
CADENCES = ONCE, DAILY, WEEKLY, MONTHLY = ("none", "daily", "weekly", "monthly")
STATUSES = NOT_STARTED, IN_PROGRESS, COMPLETED = (
    "Not Started",
    "In Progress",
    "Completed",
)

_ID_FIELD = Field("id", BIGINT, required=True, default=Generated.SERIAL)
_CREATED_AT_FIELD = Field("created_at", TIMESTAMP, default=Generated.LOAD_TIME)

PERSON = Table(
    "person",
    (
        _ID_FIELD,
        Field(
            "full_name", TEXT, "The staff member's name", required=True, max_length=255
        ),
        _CREATED_AT_FIELD,
    ),
)

TASK = Table(
    "task",
    (
        _ID_FIELD,
        Field(
            "title", TEXT, "What is to be done, in short", required=True, max_length=255
        ),
        Field("description", TEXT, "Instructions for whoever does it", max_length=255),
        Field("start_date", DATE, "The first due date", required=True),
        Field(
            "recurrence",
            TEXT,
            "How often it repeats",
            required=True,
            labels=CADENCES,
            default=ONCE,
        ),
        Field("recurrence_count", INT, "How many times it is due; null if open-ended"),
        Field("recurrence_end_date", DATE, "The last day on which it may be due"),
        _CREATED_AT_FIELD,
    ),
)

# At most one assignment per task, person and start date. Null start dates compare as equal.
ASSIGNMENT_UNIQUE_KEY = UniqueKey(
    ("task_id", "person_id", "assigned_from"),
    null_as={"assigned_from": date(1900, 1, 1)},
)

TASK_ASSIGNMENT = Table(
    "task_assignment",
    (
        _ID_FIELD,
        Field("task_id", BIGINT, required=True, parent=TASK, cascade=True),
        Field("person_id", BIGINT, required=True, parent=PERSON, cascade=True),
        Field("assigned_from", DATE, "The first day on which the person owns the task"),
        Field("assigned_to", DATE, "The last such day; null if the window is open"),
    ),
    unique=(
        UniqueKey(("task_id", "person_id", "assigned_from", "assigned_to")),
        ASSIGNMENT_UNIQUE_KEY,
    ),
)

TASK_OCCURRENCE = Table(
    "task_occurrence",
    (
        _ID_FIELD,
        Field("task_id", BIGINT, parent=TASK, cascade=True),
        Field(
            "occurrence_date", DATE, "The day on which the work is due", required=True
        ),
        Field(
            "status",
            TEXT,
            "How far it has come",
            required=True,
            labels=STATUSES,
            default=NOT_STARTED,
        ),
        Field(
            "assigned_person_id",
            BIGINT,
            "Overrides the task's owner for this day",
            parent=PERSON,
        ),
        Field("completed_at", TIMESTAMP, "When the work counts as done"),
    ),
    unique=(UniqueKey(("task_id", "occurrence_date")),),
)

# In dependency order: parent tables before their children.
TASK_TABLES = (PERSON, TASK, TASK_ASSIGNMENT, TASK_OCCURRENCE)

# The next two tables are optional: only the custom day and prerequisite jobs read them.
TASK_DAY_RULE = Table(
    "task_day_rule",
    (
        _ID_FIELD,
        Field("task_id", BIGINT, required=True, parent=TASK, cascade=True),
        Field(
            "period",
            TEXT,
            "What the day is chosen in",
            required=True,
            labels=("week", "month", "year"),
        ),
        Field("month", INT, "For yearly rules: 1 to 12, or null for the whole year"),
        Field("weekday", INT, "1 (Monday) to 7 (Sunday); null for any day"),
        Field(
            "ordinal",
            INT,
            "Which of those days; negative counts from the end, and null takes all",
        ),
    ),
)

TASK_DEPENDENCY = Table(
    "task_dependency",
    (
        _ID_FIELD,
        Field("task_id", BIGINT, required=True, parent=TASK, cascade=True),
        Field(
            "prerequisite_id",
            BIGINT,
            "A task that comes first",
            required=True,
            parent=TASK,
            cascade=True,
        ),
    ),
)
