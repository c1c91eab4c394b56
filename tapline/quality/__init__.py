"""Data-quality checks.

A check maps a table to its violating rows (or groups); no rows means a
pass.  Row-level rules can also be fused: :func:`tapline.quality.rules.validate`
evaluates every row rule of a table in one aggregation pass and reports one
row per rule with its failure count, severity and status.
"""
