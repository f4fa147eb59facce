"""Working folders and stored tables that remain readable if a job fails mid-write."""
