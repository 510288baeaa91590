"""DataFrame operators: merge, events, calendar, quotes, listings, statements."""
