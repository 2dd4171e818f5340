"""Readers and writers: the feed, the catalogue, the country list, tables and exports."""
