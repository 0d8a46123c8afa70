"""End-to-end jobs that read a dataset, apply operators and publish the results."""
