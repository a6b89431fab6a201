"""Generic DataFrame operators with no airline-specific logic."""
