"""DataFrame operators: change-log cleanup, the star schema, reports, measures and checks."""
