-- The rows of `gaps`, which the enclosing statement defines, as findings without their wording.
-- `factor` is the rule's weight times the store priority. `own_priority` overrides the category's.
SELECT g.rule_id, session_id, run_date, store, g.maj_cat, gen_art_number, var_art, attr_dim, attr_val,
       lost_qty::DOUBLE AS lost_qty, fix_action,
       lost_qty * factor * coalesce(own_priority, c.priority, 0.5) * pow(0.95, ${as_of} - run_date) AS severity
FROM (
    FROM gaps
    UNION ALL BY NAME
    SELECT '' AS store, '' AS maj_cat, 0::BIGINT AS gen_art_number, '' AS var_art, '' AS attr_dim,
           '' AS attr_val, 0::DOUBLE AS own_priority
    WHERE false
) g
LEFT JOIN ${category_priority} c ON c.rule_id = g.rule_id AND c.maj_cat = g.maj_cat
