"""Generic DataFrame operators with no deal or campaign logic."""
