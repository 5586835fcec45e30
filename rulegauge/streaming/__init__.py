"""Structured Streaming jobs that update tables incrementally as events arrive.

Events can arrive days late and must still be counted, so no job drops rows behind a watermark.
"""
