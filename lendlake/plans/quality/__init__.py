"""Data quality rules, the pre-publication quality gate and run history."""
