WITH fault (table_name, id, rule) AS (
    SELECT table_name, id, 'not_null' FROM {{check_not_null}}
    UNION ALL SELECT table_name, id, 'length' FROM {{check_length}}
    UNION ALL SELECT table_name, id::VARCHAR, 'enum' FROM {{check_enum}}
    UNION ALL SELECT table_name, id, 'unique' FROM {{check_unique}}
    UNION ALL SELECT 'task_assignment', id::VARCHAR, 'unique' FROM {{check_unique_expr}}
), given (table_name, id, task_id, person_id, stamp) AS (
    SELECT 'task_occurrence', id, task_id, assigned_person_id,
           CASE WHEN status = 'Completed' THEN timezone('UTC', occurrence_date::TIMESTAMP) ELSE completed_at END
    FROM task_occurrence
    UNION ALL SELECT 'task_assignment', id, task_id, person_id, NULL FROM task_assignment
    UNION ALL SELECT 'task', id, NULL, NULL, NULL FROM task
    UNION ALL SELECT 'person', id, NULL, NULL, NULL FROM person
), checked AS (
    SELECT *,
           (SELECT arg_min(rule, list_position(['not_null', 'length', 'enum', 'unique'], rule))
            FROM fault WHERE fault.table_name = given.table_name AND fault.id = given.id::VARCHAR) AS rule
    FROM given
), decided AS (
    SELECT *,
           CASE WHEN rule IS NOT NULL THEN rule
                WHEN task_id IS NOT NULL
                     AND task_id NOT IN (SELECT id FROM checked WHERE table_name = 'task' AND rule IS NULL)
                    THEN 'foreign_key'
                WHEN person_id IS NOT NULL
                     AND person_id NOT IN (SELECT id FROM checked WHERE table_name = 'person' AND rule IS NULL)
                    THEN 'foreign_key'
                ELSE 'loaded' END AS outcome
    FROM checked
)
SELECT table_name, id, outcome, CASE WHEN outcome = 'loaded' THEN stamp END AS completed_at FROM decided
