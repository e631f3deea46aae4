"""Daily metrics per currency, the jobs that store them, and their dashboard variants."""
