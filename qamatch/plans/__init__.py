"""End-to-end jobs.  Each job takes a session and the folder of staged tables."""
