"""tidewater: event analytics on Spark.

DataFrame operators for keyed topics, carts built from add/remove deltas,
time windows (tumbling, hopping, cumulating), interval joins, row patterns,
late-data handling and framed-Avro / JSON / CSV codecs.  Every operator takes
and returns DataFrames and works on bounded tables; the ones under
``tidewater.streaming`` run the same logic on Structured Streaming inputs.
"""

__version__ = "0.1.0"
