"""Synthetic tables, brute-force reference implementations and assertion helpers for the tests."""
