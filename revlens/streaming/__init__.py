"""Structured Streaming jobs: reviews and catalogue exports processed as they arrive.

Every job runs with an ``availableNow`` trigger and a checkpoint on shared
storage, so a stopped job restarts from its last committed batch without
losing or repeating rows.
"""
