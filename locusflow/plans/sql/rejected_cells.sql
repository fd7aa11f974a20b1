SELECT cellid,
    if(count(allele) < 6, 'incomplete', 'unlabelled') AS reason,
    coalesce(string_agg(slot, ',' ORDER BY slot) FILTER (allele IS NULL), '') AS bad_slots,
    descent IS NOT NULL AS has_descent
FROM slot_values JOIN map_descent USING (cellid) ANTI JOIN clean_cells USING (cellid)
GROUP BY cellid, descent
