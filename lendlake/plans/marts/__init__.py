"""Reporting tables for the risk and data teams."""
