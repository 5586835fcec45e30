"""Data sources and sinks: the three input logs and the warehouse tables."""
