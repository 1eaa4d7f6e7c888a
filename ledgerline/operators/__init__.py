"""DataFrame -> DataFrame operators: keys, calendars, windows, checks, graphs."""
