"""Ready-made jobs: each takes a session and the folder holding the tables and returns the
job's result as a DataFrame. Expected-result SQL (DuckDB dialect, over the same tables as
views) sits next to the jobs whose result it states, as ``*_SQL`` constants."""
