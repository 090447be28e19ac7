"""Structured Streaming jobs over the rating feed.

Each job takes ``(spark, data_dir, output)``, processes all available events, and returns its output
table. Rerunning with the same ``output`` resumes where the previous run finished or was interrupted,
with exactly-once semantics. Extra keyword arguments are passed to :class:`halfstar.streaming.feed.FeedSource`.
"""
