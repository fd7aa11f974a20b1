WITH split AS (
    SELECT file_name, line_no,
        NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){8}') AS malformed,
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1) AS fields
    FROM csv_lines
    WHERE line_no <> 1 AND line_text <> ''
), unquoted AS (
    SELECT *, [
        nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), 'NA')
        FOR field IN fields IF NOT malformed
    ] AS v
    FROM split
)
SELECT file_name, line_no, malformed, v[1] AS cellid, v[2] AS ancestry,
    v[3] AS hla_a_1, v[4] AS hla_a_2, v[5] AS hla_b_1, v[6] AS hla_b_2, v[7] AS hla_c_1,
    v[8] AS hla_c_2
FROM unquoted
