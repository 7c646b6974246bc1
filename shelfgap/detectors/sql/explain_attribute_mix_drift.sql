-- The shares and the likely cause behind each alert of rule R3.
SELECT session_id, maj_cat, attr_dim, attr_val, lost_qty,
       if(attr_dim = 'FIT', 0, plan_share) AS baseline_pct, actual_share AS actual_pct,
       round(actual_pct - baseline_pct, 9) AS drift_signed, mj_total_ship,
       CASE attr_dim WHEN 'M_VND_CD' THEN if(drift_signed > 0, 'vendor_skew', 'vendor_stock_out')
                     WHEN 'CLR' THEN if(drift_signed > 0, 'colour_surplus', 'colour_stock_gap')
                     WHEN 'FAB' THEN 'fabric_pool' WHEN 'RNG_SEG' THEN 'segment_mismatch' WHEN 'FIT' THEN 'fit_ignored'
                     WHEN 'M_YARN_02' THEN 'yarn_off_plan' ELSE 'weave_off_plan' END AS likely_cause
FROM ${attribute_mix_drift}
JOIN ${attribute_mix_alignment} USING (session_id, maj_cat, attr_dim, attr_val)
JOIN (SELECT session_id, maj_cat, sum(ship_qty) AS mj_total_ship FROM alloc_history WHERE ship_qty > 0 GROUP BY ALL)
    USING (session_id, maj_cat)
