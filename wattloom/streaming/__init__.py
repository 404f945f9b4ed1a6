"""Structured Streaming jobs that incrementally update tables, handling late, duplicate and out-of-order rows."""
