"""Structured Streaming jobs: alert transitions, window rollups, scrape-log
ingest, streamed target health and request serving, each restartable from its
checkpoint."""
