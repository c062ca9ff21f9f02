"""Anomaly, drift and service-level monitors. They warn but never block publication."""
