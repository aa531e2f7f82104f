"""Jobs that read inputs, apply operators and publish tables."""
