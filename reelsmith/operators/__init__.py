"""Generic DataFrame operators with no film-specific logic."""
