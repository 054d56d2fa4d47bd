"""bedcast: occupancy forecasting and capacity planning for networks of shelters, on Spark.

The library is a set of DataFrame-to-DataFrame operators (``bedcast.operators``), column
functions (``bedcast.functions``), table readers and writers (``bedcast.sources``),
Structured Streaming jobs (``bedcast.streaming``) and named end-to-end jobs
(``bedcast.plans``) that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
