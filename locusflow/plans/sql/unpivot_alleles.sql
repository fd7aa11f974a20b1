SELECT * FROM typed_slots WHERE descent IN ('Asian', 'European')
