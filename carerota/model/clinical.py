"""Schemas for the five clinical tables. Keys are UUID strings, and timestamps have no time zone."""

from carerota.model.spec import (
    BOOLEAN,
    TIMESTAMP_NTZ,
    DATE,
    TEXT,
    Field,
    Generated,
    Table,
    UniqueKey,
)

# Standard status values. They are not enforced, so other values also occur in the data.
ENCOUNTER_STATUSES = ("planned", "in-progress", "finished", "cancelled")
PRESCRIPTION_STATUSES = ("active", "completed", "cancelled")

_ID_FIELD = Field("id", TEXT, required=True, uuid=True, default=Generated.UUID)
_CREATED_AT_FIELD = Field("created_at", TIMESTAMP_NTZ, default=Generated.LOAD_TIME)

PATIENT = Table(
    "patient",
    (
        _ID_FIELD,
        Field(
            "identifier", TEXT, "Medical record number", required=True, max_length=255
        ),
        Field("name", TEXT, "Name as registered", required=True, max_length=255),
        Field("gender", TEXT, "Administrative gender, as free text", max_length=10),
        Field("birth_date", DATE, "Day of birth"),
        Field("address", TEXT, "Postal address, possibly on several lines"),
        Field("telecom", TEXT, "Phone number or mail address", max_length=255),
        Field("active", BOOLEAN, "True while the record is in use", default=True),
        _CREATED_AT_FIELD,
    ),
    unique=(UniqueKey(("identifier",)),),
)

PRACTITIONER = Table(
    "practitioner",
    (
        _ID_FIELD,
        Field("identifier", TEXT, "Licence number", required=True, max_length=255),
        Field("name", TEXT, "Name as licensed", required=True, max_length=255),
        Field("specialty", TEXT, "Field of practice", max_length=255),
        Field("telecom", TEXT, "Phone number or mail address", max_length=255),
        Field(
            "active", BOOLEAN, "True while the clinician practises here", default=True
        ),
        _CREATED_AT_FIELD,
    ),
    unique=(UniqueKey(("identifier",)),),
)

ENCOUNTER = Table(
    "encounter",
    (
        _ID_FIELD,
        Field(
            "patient_id", TEXT, "Who was seen", required=True, uuid=True, parent=PATIENT
        ),
        Field(
            "practitioner_id",
            TEXT,
            "Who saw them, if known",
            uuid=True,
            parent=PRACTITIONER,
        ),
        Field(
            "status", TEXT, "How far the visit has come", required=True, max_length=50
        ),
        Field(
            "encounter_date",
            TIMESTAMP_NTZ,
            "When the visit begins",
            default=Generated.LOAD_TIME,
        ),
        Field("reason", TEXT, "Why the patient came, as free text"),
        _CREATED_AT_FIELD,
    ),
)

OBSERVATION = Table(
    "observation",
    (
        _ID_FIELD,
        Field(
            "patient_id",
            TEXT,
            "Who was measured",
            required=True,
            uuid=True,
            parent=PATIENT,
        ),
        Field(
            "encounter_id",
            TEXT,
            "The visit, unless taken at home",
            uuid=True,
            parent=ENCOUNTER,
        ),
        Field("type", TEXT, "What was measured", required=True, max_length=255),
        Field("value", TEXT, "The reading, as text", required=True, max_length=255),
        Field("unit", TEXT, "What the reading is expressed in", max_length=50),
        Field(
            "recorded_at",
            TIMESTAMP_NTZ,
            "When the reading was taken",
            default=Generated.LOAD_TIME,
        ),
    ),
    redelivered=True,
)

MEDICATION_REQUEST = Table(
    "medication_request",
    (
        _ID_FIELD,
        Field(
            "patient_id",
            TEXT,
            "Who it is for",
            required=True,
            uuid=True,
            parent=PATIENT,
        ),
        Field(
            "practitioner_id",
            TEXT,
            "Who wrote it",
            required=True,
            uuid=True,
            parent=PRACTITIONER,
        ),
        Field("medication_name", TEXT, "The drug", required=True, max_length=255),
        Field("dosage", TEXT, "How much to take and how often", max_length=255),
        Field(
            "status",
            TEXT,
            "Whether it is still to be taken",
            required=True,
            max_length=50,
        ),
        _CREATED_AT_FIELD,
    ),
    redelivered=True,
)

# Listed in dependency order: parent tables before their children.
CLINICAL_TABLES = (PATIENT, PRACTITIONER, ENCOUNTER, OBSERVATION, MEDICATION_REQUEST)
