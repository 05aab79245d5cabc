"""Continuously maintained jobs on Structured Streaming. Progress is kept in a checkpoint
folder, so a restarted query resumes where it stopped; results are written per micro-batch in
an idempotent way, so a replayed micro-batch changes nothing."""
