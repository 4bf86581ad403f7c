"""Operators for cleaning, validating, enriching and merging raw tables."""
