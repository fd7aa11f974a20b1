SELECT cellid, descent,
    'HLA-A*' || COLUMNS('hla_a_.') AS '\0',
    'HLA-B*' || COLUMNS('hla_b_.') AS '\0',
    'HLA-C*' || COLUMNS('hla_c_.') AS '\0'
FROM complete_cases JOIN map_descent USING (cellid)
