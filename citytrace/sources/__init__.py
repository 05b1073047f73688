"""Readers and writers: telemetry tables, simulator traces, message logs and sinks."""
