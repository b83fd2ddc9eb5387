"""Input tables, message topics and stores that persist between job runs."""
