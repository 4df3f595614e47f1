"""Schemas, table access, landing-zone parsing and the landing-zone writers."""
