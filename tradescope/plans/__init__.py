"""Runnable jobs over a folder of tables: queries and pipelines that write."""
