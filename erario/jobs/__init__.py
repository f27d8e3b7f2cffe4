"""Jobs that write tables.

Each takes a session, the raw ``data_dir`` and an ``output_dir``. If ``output_dir`` is omitted, the
job does a trial run in a scratch directory, and its result is readable until the application ends.
"""
