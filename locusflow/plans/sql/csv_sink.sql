SELECT nullif(COLUMNS('.+'), 'NA') AS '\0' FROM raw_cells
