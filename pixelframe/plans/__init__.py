"""End-to-end batch jobs, assembled from the sources and operators."""
