"""End-to-end jobs. Each takes a Spark session and the folder that holds the yearly extract
tables (plus optional parameters) and returns its result as a DataFrame."""
