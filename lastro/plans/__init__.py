"""End-to-end jobs and reports, each a function of (spark, folder) returning a DataFrame."""
