"""Ready-made jobs. Each takes a session and the folder holding the tables
(``txns``, ``new_txns``, ``inbox_lines`` as Parquet) and returns a result frame."""
