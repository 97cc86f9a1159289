"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Every job reads whole tables from that folder (``<name>.parquet``) and
returns a DataFrame.  Parameters such as the run date or landing slice have
defaults and can be passed by keyword.
"""
