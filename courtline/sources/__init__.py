"""Readers and writers: warehouse tables, landed feed fetches, snapshot files."""
