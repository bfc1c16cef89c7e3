"""Multi-stage jobs that read and write folders and versioned tables."""
