"""End-to-end jobs and their entry points over a folder of raw tables."""
