"""Continuous jobs.

Each job reads a stream, applies the same operators as its batch form and
writes through an idempotent sink.  Jobs take input, output and checkpoint
locations and a trigger; ``trigger="available_now"`` processes everything
present and stops, which is how backfills and replays run.
"""
