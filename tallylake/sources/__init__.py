"""I/O for input tables, landing files, lake tables and scratch space."""
