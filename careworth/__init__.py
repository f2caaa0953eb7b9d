"""Score hospitals on quality per unit of spending with Apache Spark.

``functions`` contains column expressions, ``operators`` generic skew-resistant DataFrame
operators, ``sources`` readers and writers, ``plans`` the batch jobs and reports, and
``streaming`` the jobs that consume the publisher's feeds.
"""

__version__ = "0.1.0"
