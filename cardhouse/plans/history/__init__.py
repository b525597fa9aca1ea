"""Dimension history jobs: versions by date, point-in-time fact joins and backdated corrections."""
