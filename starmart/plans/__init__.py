"""Load plans: the jobs that load the source export into the warehouse."""
