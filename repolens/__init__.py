"""repolens: software-development activity analytics on Spark.

Reads landed pull-request, review, commit and weekly line-count records,
merges them into four stored tables and computes the reports over them.
"""
