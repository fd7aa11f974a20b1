SELECT cellid, max(rule_no) AS rule_no, arg_max(descent, rule_no) AS descent
FROM raw_cells LEFT JOIN descent_rules ON starts_with(ancestry, prefix_text)
GROUP BY cellid
