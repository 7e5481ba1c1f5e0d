SELECT id FROM practitioner
EXCEPT SELECT practitioner_id FROM medication_request
