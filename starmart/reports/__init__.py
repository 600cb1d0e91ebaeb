"""Measures, charts and the five report pages."""
