"""Prepare text corpora for language model training: extract, filter, deduplicate, scan, score and mix.

Throughout this package, null text is treated as empty, texts are processed in full, and offsets are end-exclusive
and measured in code points. All randomness is seeded, so task retries are deterministic.
Operators that add columns overwrite input columns with the same names and leave the rest unchanged.
"""
