"""Jobs of (spark, data_dir): each reads the tables of a data folder and returns a DataFrame."""
