"""Readers and writers for input tables, landed objects, CSV files and job output directories."""
