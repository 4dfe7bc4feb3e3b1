"""Jobs that maintain stored tables and exports. Each is safe to interrupt and rerun."""
