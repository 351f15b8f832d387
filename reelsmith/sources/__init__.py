"""Readers for source tables and files, and load targets for the results."""
