"""Reading input tables, materializing intermediate tables and publishing results."""
