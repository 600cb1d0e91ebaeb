"""Readers and writers for the raw export, incoming CSV files and stored tables."""
