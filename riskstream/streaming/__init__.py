"""Structured Streaming jobs: scoring, storing scored payments once, live reports.

Each job reads a message stream (Kafka, or files for replays), runs the
batch operators on every micro-batch inside foreachBatch, checkpoints its
offsets, and writes each batch idempotently so a restart neither loses nor
repeats records.
"""
