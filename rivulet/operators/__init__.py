"""DataFrame operators: words, lines, readings, running aggregates, windows and lateness."""
