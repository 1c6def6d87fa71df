"""Structured Streaming consumers that keep the dimensions up to date.

Key constraints apply indefinitely and late rows must never be dropped, so no watermark can be used
to expire state. Consumers therefore keep their state in their output tables, which scale with the
data, rather than in the executors' state stores.
"""
