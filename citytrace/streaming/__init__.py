"""Live jobs on Structured Streaming: per-cell window figures, rankings and scoring."""
