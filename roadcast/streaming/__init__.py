"""Streaming jobs. Each ``start_*`` function returns its running queries; pass them to ``schedule.await_queries``.

Final results are independent of input order, micro-batch boundaries and restarts.
"""
