"""Data sources and sinks: input tables, landing files, databases, stores and exports."""
