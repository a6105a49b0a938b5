"""Structured Streaming drivers: ingesting archives as they arrive in a drop
folder, and refreshing the published tables when a load brought new files."""
