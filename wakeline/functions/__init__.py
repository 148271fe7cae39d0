"""Column expressions: numbers, times, speeds, positions and gear classes."""
