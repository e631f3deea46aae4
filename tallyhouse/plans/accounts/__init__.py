"""Account-level reports: activity, money flows and payment patterns."""
