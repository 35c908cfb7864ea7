"""Structured Streaming jobs for the live feed and incoming vendor files.

Restatements can arrive years late and must still be applied, so no stream uses a watermark.
"""
