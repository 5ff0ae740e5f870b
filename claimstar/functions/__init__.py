"""Column expressions shared by loads and analytics, all built from Spark functions."""
