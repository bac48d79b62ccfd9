"""Streaming jobs that watch an inbox directory and incrementally update a persistent table.

Each job stores its checkpoint next to its table, so it can restart without losing or duplicating
rows. Without an ``interval``, a job processes the available data and stops; with one, such as
"1 minute", it keeps running on a processing-time trigger.
"""
