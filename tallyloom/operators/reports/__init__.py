"""Metrics for recurring product reports."""
