"""Column expressions shared by the plans (built-in Spark functions only)."""
