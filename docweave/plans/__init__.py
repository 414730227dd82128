"""Named jobs.  Each takes a session and a folder of source tables and returns a DataFrame."""
