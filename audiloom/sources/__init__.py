"""Input readers and output storage."""
