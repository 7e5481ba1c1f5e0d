SELECT DISTINCT table_name, column_name, id
FROM {{table_cells}}
WHERE cell IS NULL AND table_name || '.' || column_name IN (
    'patient.identifier', 'patient.name', 'practitioner.identifier', 'practitioner.name',
    'encounter.patient_id', 'encounter.status',
    'observation.patient_id', 'observation.type', 'observation.value',
    'medication_request.patient_id', 'medication_request.practitioner_id',
    'medication_request.medication_name', 'medication_request.status',
    'person.full_name', 'task.title', 'task.start_date', 'task.recurrence',
    'task_assignment.task_id', 'task_assignment.person_id',
    'task_occurrence.occurrence_date', 'task_occurrence.status'
)
