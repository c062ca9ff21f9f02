"""Models for default risk, volume forecasting, outlier detection and probabilistic matching."""
