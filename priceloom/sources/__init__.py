"""Data I/O: input tables, text files, stored outputs, file layouts and scratch space."""
