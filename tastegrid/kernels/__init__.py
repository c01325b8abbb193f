"""NumPy kernels for one bounded block of Arrow data. Operators split and distribute the blocks."""
