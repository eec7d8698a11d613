"""Streaming loads and monitors that watch an inbox directory and resume from checkpoints.

Each ``watch_*`` function starts and returns a streaming query. By default the query processes all
available data and stops; with a trigger ``interval`` such as ``"1 minute"`` it keeps running. Late
data is always accepted, so there are no watermarks.
"""
