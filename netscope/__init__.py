"""netscope: scenario reporting for transport-model outputs on Apache Spark.

Reads a transport model's network, hourly link loads, trips and synthetic
population for any number of scenarios and computes road, public-transport, trip
and demographic indicators per region and time period, then sets scenarios side by
side. Every report is a lazy Spark DataFrame built from built-in operators.
"""

__version__ = "0.1.0"
