"""Structured Streaming jobs that update tables incrementally as feed data arrives.

Fetches can arrive weeks late and must still be processed, so there are no watermarks, and state is stored
in sharded tables rather than executor memory. Results do not depend on batching, arrival order or restarts.
"""
