"""Whole jobs composed of the operators: calendars, feeds, stores and diffs."""
