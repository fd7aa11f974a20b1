SELECT * FROM typed_samples WHERE descent IS NOT NULL
