"""Storage utilities shared by operators and sources: file system helpers and scratch tables."""
