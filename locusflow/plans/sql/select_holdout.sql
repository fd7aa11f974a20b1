SELECT * EXCLUDE (label) FROM filter_cohort SEMI JOIN holdout_ids USING (cellid)
