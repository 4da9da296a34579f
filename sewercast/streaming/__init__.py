"""Structured Streaming jobs: the lab feed and the census feed read as they
land, kept in tables that a restart resumes without loss or double counting."""
