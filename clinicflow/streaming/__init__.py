"""Continuous extract and report over arriving appointment rows."""
