"""Readers for feeds, files and databases, and the warehouse tables that the jobs write to."""
