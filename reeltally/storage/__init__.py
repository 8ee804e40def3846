"""Storage for job output: shared folders, scratch space, snapshots and leases."""
