SELECT allele, count(DISTINCT typing_id) AS typings, count(DISTINCT subject_id) AS subjects,
    min(received_at) AS first_received
FROM complete_typing_slots ANTI JOIN cohort_shares USING (allele)
GROUP BY allele
