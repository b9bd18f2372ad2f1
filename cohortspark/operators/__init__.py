"""DataFrame-to-DataFrame operators, grouped by clinical task."""
