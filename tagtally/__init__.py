"""Keep hour-partitioned hashtag count tables up to date with Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (log, Kafka and
table I/O), ``operators`` (counting, merging, updating, ranking, graphs),
``plans`` (jobs over a folder of input tables) and ``streaming``.
"""
