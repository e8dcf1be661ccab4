"""skyledger: airline on-time analytics on Spark.

Flight records arrive as CSV lines, as JSON messages on a topic, or as byte
records on a sharded stream.  The library turns them into typed flights, ranks
weekdays, carriers, origins and routes by mean delay, finds the best two-leg
itineraries through a connecting airport, counts tokens in the shard stream,
and publishes every result to keyed tables.  Each computation is a plain
DataFrame function, so the same code answers a stored table and a live stream.

Subpackages:

* ``functions``  - column expressions (UTF-8 decoding, number and time parsing,
  the 32-bit string hash, token splitting, number rendering).
* ``sources``    - readers for the CSV lines, topic messages and shard records,
  in batch and as streams.
* ``operators``  - the DataFrame transformations behind every query.
* ``sinks``      - the keyed-table store and topic writers.
* ``plans``      - the named batch jobs, each a function of (spark, tables_dir).
* ``streaming``  - the Structured Streaming jobs.
"""

__all__ = ["schema"]
