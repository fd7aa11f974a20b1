SELECT cellid, descent, is_test, slot, allele
FROM split_slots SEMI JOIN top_vocabulary USING (allele)
