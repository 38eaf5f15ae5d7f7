"""Streaming jobs that incrementally update tables as files arrive.

Each call processes the files added since the last call with the same ``out_dir`` and then returns, so run it on a
schedule. Watermarks are not used, because late rows must be included and duplicates detected however late they arrive.
"""
