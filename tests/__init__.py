"""Test suite for wedgework."""
