-- Severities as of the audit day, from the factors in the payloads.
WITH parsed AS (
    SELECT *, if(json_valid(detail_json), detail_json, '{}') AS payload
    FROM alert_history
    WHERE run_date <= ${as_of}
), factors AS (
    SELECT alert_id, rule_id, severity,
           coalesce(try_cast((payload -> '$.store_priority')::VARCHAR AS DOUBLE), 0.5) AS store_priority,
           coalesce(try_cast((payload -> '$.majcat_priority')::VARCHAR AS DOUBLE), 0.5) AS majcat_priority,
           pow(0.95, ${as_of} - run_date) AS recency_decay,
           coalesce(MAP {'R2': 0.7, 'R3': 0.7, 'R4': 0.9, 'R5': 0.8, 'R7': 0.5, 'R8': 1.5, 'R9': 1.2}[rule_id],
                    1)::DOUBLE AS rule_weight,
           lost_qty * store_priority * majcat_priority * recency_decay * rule_weight AS new_severity
    FROM parsed
)
SELECT * EXCLUDE (severity),
       CASE WHEN round(severity, 6) > 5000 THEN 'CRITICAL' WHEN round(severity, 6) > 1000 THEN 'HIGH'
            ELSE if(round(severity, 6) > 100, 'MEDIUM', 'LOW') END AS old_bucket,
       CASE WHEN round(new_severity, 6) > 5000 THEN 'CRITICAL' WHEN round(new_severity, 6) > 1000 THEN 'HIGH'
            ELSE if(round(new_severity, 6) > 100, 'MEDIUM', 'LOW') END AS new_bucket
FROM factors
