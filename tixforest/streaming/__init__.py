"""Structured Streaming jobs: tickets are encoded, merged and scored as extract files arrive.

Each job reads a folder of extract files as a file stream, keeps its progress in a checkpoint
folder, and writes through an exactly-once sink, so stopping and restarting a job neither loses
nor repeats output rows.
"""
