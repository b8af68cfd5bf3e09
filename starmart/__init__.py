"""starmart: a Spark-native e-commerce analytics engine.

It turns replicated change logs of a marketplace's order database into clean
current and historical tables, builds a star schema of order items with
customer, seller, product and date dimensions, checks its quality, and answers
revenue, profit, delivery and review questions through reports and reusable
measures, in batch or as a stream.
"""

__version__ = "0.1.0"
