"""A/B testing, from user assignment to effect estimation.

Statistical tests take one row per randomization unit, with `experiment`, `unit_id`, `arm` and numeric
metrics. Arm 'a' is the control. Results have one row per treatment arm: columns ending in `_a` describe
the control, those ending in `_b` describe the treatment, and `effect` is treatment minus control. Tests
are two-sided, and undefined statistics are null.
"""
