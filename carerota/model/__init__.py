"""Table schemas and their constraints."""

from carerota.model.clinical import (
    CLINICAL_TABLES,
    ENCOUNTER,
    MEDICATION_REQUEST,
    OBSERVATION,
    PATIENT,
    PRACTITIONER,
)
from carerota.model.feeds import (
    DELETE_REQUEST,
    FEEDS,
    INSERT_REQUEST,
    OCCURRENCE_UPDATE,
)
from carerota.model.spec import Field, Generated, Table, UniqueKey
from carerota.model.tasks import (
    PERSON,
    TASK,
    TASK_ASSIGNMENT,
    TASK_DAY_RULE,
    TASK_DEPENDENCY,
    TASK_OCCURRENCE,
    TASK_TABLES,
)

ALL_TABLES = (*CLINICAL_TABLES, *TASK_TABLES)

__all__ = [
    "ALL_TABLES",
    "CLINICAL_TABLES",
    "DELETE_REQUEST",
    "ENCOUNTER",
    "FEEDS",
    "INSERT_REQUEST",
    "MEDICATION_REQUEST",
    "OBSERVATION",
    "OCCURRENCE_UPDATE",
    "PATIENT",
    "PERSON",
    "PRACTITIONER",
    "TASK",
    "TASK_ASSIGNMENT",
    "TASK_DAY_RULE",
    "TASK_DEPENDENCY",
    "TASK_OCCURRENCE",
    "TASK_TABLES",
    "Field",
    "Generated",
    "Table",
    "UniqueKey",
]
