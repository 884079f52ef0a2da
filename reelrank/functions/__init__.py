"""Column expressions, and the array routines that run inside tasks."""
