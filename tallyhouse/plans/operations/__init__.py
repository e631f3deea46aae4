"""Operation lifecycle reports, from queued to final status."""
