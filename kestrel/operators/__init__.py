"""DataFrame operators: routing, running aggregates, windows, watermarks, alerts, text."""
