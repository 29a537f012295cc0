"""DataFrame-to-DataFrame operators. Each is usable on its own and as a job step."""
