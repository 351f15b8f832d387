"""Aggregation, validation and append jobs for the ratings, the largest source table."""
