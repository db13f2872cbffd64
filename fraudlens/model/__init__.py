"""Feature encoding, training, tuning and scoring of the fraud classifier on Spark ML."""
