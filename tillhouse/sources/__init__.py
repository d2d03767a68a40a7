"""Storage layer: input files, databases, warehouse tables and scratch space."""
