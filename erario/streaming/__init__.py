"""Structured Streaming jobs that update tables incrementally as files arrive.

No stream uses a watermark: a line or filing for any year may arrive at any time and must be
included. State therefore grows with the number of municipality-years, not with the rows processed.
"""
