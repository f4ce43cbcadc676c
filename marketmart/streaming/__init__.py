"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

The ``start_`` functions take any streaming DataFrame and return the running query. The ``stream_``
entry points process all files currently available in a staging table or the ``inbox`` directory,
then stop and return the table. No job uses a watermark, because late data must never be dropped.
"""
