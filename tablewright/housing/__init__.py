"""Business rules and features for the housing tables, shared by batch and streaming jobs."""
