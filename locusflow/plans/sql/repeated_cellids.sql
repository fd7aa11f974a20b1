SELECT cellid, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    count(DISTINCT [ancestry, hla_a_1, hla_a_2, hla_b_1, hla_b_2, hla_c_1, hla_c_2])
        AS raw_versions,
    (
        SELECT count(DISTINCT (descent, alleles)) FROM clean_csv_lines AS cleaned
        WHERE cleaned.cellid = lines.cellid
    ) AS clean_versions
FROM csv_scan AS lines
WHERE cellid <> ''
GROUP BY cellid
HAVING n_lines > 1
