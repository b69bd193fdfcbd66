"""Readers that parse input tables and landing files into typed, validated rows."""
