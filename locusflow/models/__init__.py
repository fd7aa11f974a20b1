"""Classifiers that predict the descent of a sample from its six alleles."""
