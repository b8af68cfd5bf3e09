"""Multi-step jobs that write: the star build, incremental loads and the quality gate."""
