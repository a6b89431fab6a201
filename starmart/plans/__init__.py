"""Build plans: table dependencies and the jobs that write the tables."""
