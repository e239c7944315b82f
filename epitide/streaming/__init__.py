"""Structured Streaming jobs that update versioned tables as files arrive in a landing folder.

Late data is never dropped, so there are no watermarks. State still stays small because it is
stored per series point, facility or chain after map-side aggregation, never per input row.
"""
