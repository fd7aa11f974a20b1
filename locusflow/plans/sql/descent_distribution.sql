SELECT descent, count(*) AS n, row_number() OVER (ORDER BY n DESC, descent)::INT AS rank
FROM clean_cells
GROUP BY descent
