WITH RECURSIVE folded AS (
    SELECT id, birth_date,
           nullif(translate(trim(COLUMNS('identifier|telecom'), ' '),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
    FROM patient
), link AS (
    SELECT a.id, b.id AS other FROM folded a JOIN folded b USING (identifier)
    UNION SELECT a.id, b.id FROM folded a JOIN folded b USING (telecom, birth_date)
), reach (patient_id, member) AS (
    SELECT id, id FROM patient
    UNION SELECT patient_id, other FROM reach JOIN link ON link.id = member
)
SELECT patient_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY patient_id
