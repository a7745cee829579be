"""Viewing-log analytics on Spark.

Load and validate playback events and movie catalogues, group events into
viewing sessions in batch or with Structured Streaming, and report trends,
rankings, engagement and delivery audits. Every operator is a function from
DataFrames to a DataFrame, so batch and streaming jobs share their logic.
"""
