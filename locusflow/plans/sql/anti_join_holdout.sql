SELECT * EXCLUDE (label) FROM filter_cohort ANTI JOIN holdout_ids USING (cellid)
