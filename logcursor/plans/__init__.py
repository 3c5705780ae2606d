"""Ready-made jobs over a table folder: each takes ``(spark, folder)`` and returns a DataFrame.

* ``progress``: where groups stand, what they have left, where they start.
* ``records``: projections, decoding, batch tagging, ordered reads, log health.
* ``consumption``: deliveries, acknowledgements and the commit history.
* ``stats``: sketches, exact and approximate percentiles, samples.
* ``streams``: the log read as a stream, with at-least-once and exactly-once output.
* ``maintenance``: jobs that write commits, trimmed logs and landed tables.
"""
