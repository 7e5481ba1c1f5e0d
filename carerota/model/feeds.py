"""Schemas for the change feeds of pending writes. Records can arrive late, out of order or duplicated."""

from carerota.model.spec import BIGINT, TIMESTAMP, TEXT, Field, Table

INSERT_REQUEST = Table(
    "insert_request",
    (
        Field("request_id", BIGINT, "The order of submission", required=True),
        Field("table_name", TEXT, "The table that the row is meant for"),
        Field("payload", TEXT, "A JSON object with some of that table's columns"),
        Field("received_at", TIMESTAMP, required=True),
    ),
    redelivered=True,
)

OCCURRENCE_UPDATE = Table(
    "occurrence_update",
    (
        Field(
            "update_id", BIGINT, "Orders changes made at the same time", required=True
        ),
        Field("occurrence_id", BIGINT, "The occurrence to change"),
        Field("status", TEXT, "The new status; null leaves it as it is"),
        Field(
            "assigned_person_id", BIGINT, "The new assignee; null leaves it as it is"
        ),
        Field("changed_at", TIMESTAMP, required=True),
        Field("received_at", TIMESTAMP, required=True),
    ),
    redelivered=True,
)

# Each request identifies the row to delete in the corresponding "<table>_id" column.
DELETE_REQUEST = Table(
    "delete_request",
    (
        Field("request_id", BIGINT, required=True),
        Field("task_id", BIGINT),
        Field("person_id", BIGINT),
        Field("patient_id", TEXT),
        Field("practitioner_id", TEXT),
        Field("encounter_id", TEXT),
        Field("received_at", TIMESTAMP, required=True),
    ),
    redelivered=True,
)

FEEDS = (INSERT_REQUEST, OCCURRENCE_UPDATE, DELETE_REQUEST)
