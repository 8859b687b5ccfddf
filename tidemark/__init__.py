"""tidemark: change-data-capture on Spark.

Decodes database row changes from a broker feed, archives them, keeps a current-state
table per source table and sets aside records that cannot be applied.
"""
