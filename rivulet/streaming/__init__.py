"""Structured Streaming jobs: file-fed sources, per-key state, event-time windows with
watermarks, exactly-once sinks and restart from checkpoints."""
