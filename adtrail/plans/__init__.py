"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Every job function takes ``(spark, data_dir)``; ``data_dir`` holds the input
tables as ``<name>.parquet``.  Jobs that also write tables (stores, topic
folders, quarantine) write them under the session's shared work folder.
"""
