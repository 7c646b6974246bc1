-- The findings of all nine rules, without their wording.
FROM ${unallocated_demand}
UNION ALL FROM ${size_mix_drift}
UNION ALL FROM ${attribute_mix_drift}
UNION ALL FROM ${binding_cap}
UNION ALL FROM ${dc_stock_gap}
UNION ALL FROM ${hold_heavy}
UNION ALL FROM ${stalled_despatch}
UNION ALL FROM ${category_regression}
UNION ALL FROM ${store_starvation}
