"""End-to-end jobs. Each job takes a session and the folder holding the tables, reads the
tables it needs and returns a DataFrame (some also write tables or models)."""
