"""Storage I/O: landing files, stored tables, exports and scratch space."""
