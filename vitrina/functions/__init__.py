"""Column expressions shared by the jobs: normalised keys, checks and ids."""
