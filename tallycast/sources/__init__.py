"""Data sources: archived tables, archive replays, topics and queues."""
