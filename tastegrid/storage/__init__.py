"""Storage for intermediate tables and job outputs on the shared file system."""
