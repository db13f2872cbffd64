"""The folder-watching scoring job on Structured Streaming."""
