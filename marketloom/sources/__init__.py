"""Input readers and atomic table storage, so an interrupted job never leaves a partially written table."""
