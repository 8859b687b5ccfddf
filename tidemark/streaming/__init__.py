"""Streaming queries, the keyed state table they maintain, triggers and run folders."""
