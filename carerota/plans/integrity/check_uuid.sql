SELECT DISTINCT table_name, column_name, id, cell AS value
FROM {{table_cells}}
WHERE table_name IN ('patient', 'practitioner', 'encounter', 'observation', 'medication_request')
  AND column_name IN ('id', 'patient_id', 'practitioner_id', 'encounter_id')
  AND regexp_replace(cell, '[0-9a-fA-F]', '0', 'g') <> '00000000-0000-0000-0000-000000000000'
