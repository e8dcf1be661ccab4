"""Structured Streaming jobs.  Each reads a stream, keeps its state in Spark's
state store under a checkpoint, and writes results by epoch so that a restart
resumes where it stopped and a replayed micro-batch changes nothing."""
