SELECT cellid, slot, is_test, allele, n, p_european, p_asian
FROM split_slots LEFT JOIN frequency_fit USING (allele)
