"""Output sinks: stored tables, saved report runs and the buyers' spreadsheet."""
