"""Readers and writers for text edge lists, key/value files, input tables and versioned result tables."""
