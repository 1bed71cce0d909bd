"""Readers for the feed tables, the progress log and staged arrival ticks."""
