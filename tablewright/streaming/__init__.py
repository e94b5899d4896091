"""Streaming jobs that incrementally update tables as files arrive.

They take the same arguments as batch jobs, plus ``Pace``. Given the same ``output_dir``,
a job resumes where it stopped. Late-arriving rows are always processed, so there is no watermark.
"""
