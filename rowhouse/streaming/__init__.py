"""Structured Streaming jobs that keep stored tables up to date as data arrives.

Rows can arrive arbitrarily late, so no job sets a watermark. Each job stores its checkpoint next to
its output, and replaying a micro-batch after a restart is idempotent.
"""
