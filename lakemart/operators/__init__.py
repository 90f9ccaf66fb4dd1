"""Domain-independent DataFrame operators that avoid processing all rows of a hot key in a single task."""
