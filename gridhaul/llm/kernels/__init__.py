"""NumPy and Arrow kernels that process one bounded batch of rows within a task."""
