"""Streaming jobs that update tables incrementally as rows and files arrive.

No stream uses a watermark, because corrections can arrive weeks late and must still take
precedence. Without a watermark, Spark's state store would grow unbounded, so state is kept in the
output tables and each micro-batch reads only the affected partition folders. All updates are
idempotent, so replaying a micro-batch after a restart is safe.
"""
