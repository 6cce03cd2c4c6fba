"""Customer segmentation on Spark.

Cleans retail invoice lines, profiles every customer by recency, frequency
and spend (RFM), clusters the profiles into named segments with k-means,
publishes the results as tables, tags the live order stream with each
customer's segment and answers the dashboard's summary and lookup questions.

Layout:

* ``custseg.sources``   -- reading invoice exports and order messages, publishing tables
* ``custseg.functions`` -- column expressions (time parsing, rounding, names)
* ``custseg.operators`` -- DataFrame -> DataFrame building blocks
* ``custseg.streaming`` -- Structured Streaming jobs over the order messages
* ``custseg.plans``     -- runnable jobs and reports over a folder of tables
"""

__version__ = "0.1.0"
