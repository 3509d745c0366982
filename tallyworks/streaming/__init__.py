"""Streaming jobs that incrementally update stored results.

Each job takes a streaming DataFrame, ``arrivals`` (by default, the files of its source table), processes all
available data, and returns the stored result. Rerunning with the same ``output_dir`` resumes from the checkpoint.
The stored state is specific to one set of parameters, so different parameters need a different folder.
Replicated rows can arrive weeks late and must all be included, so no job sets a watermark.
"""
