"""Data sources and sinks: input tables, CSV batches, the bronze folder and the warehouse."""
