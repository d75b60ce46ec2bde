"""Pipeline jobs that read and validate tables, compose operators and write the results."""
