"""NumPy kernels that Spark tasks apply to one image or one batch at a time."""
