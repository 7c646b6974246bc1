-- The sessions whose alerts a refresh replaces, per rule.
SELECT rule_id, session_id
FROM (VALUES ('R1', 7), ('R2', 7), ('R3', 7), ('R4', 7), ('R5', 7), ('R7', 7), ('R8', 1), ('R9', 7), ('R10', 30))
    rules (rule_id, window_days)
JOIN ${silver_sessions}
    ON ${as_of} - run_date BETWEEN 0 AND window_days AND (status = 'SUCCESS' OR rule_id = 'R9')
