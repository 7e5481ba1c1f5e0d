SELECT * EXCLUDE (fields) FROM {{parsed_requests}}
