"""lapse: customer-retention analytics on Spark.

Turns raw e-commerce tables (customers, orders, order lines, catalogue,
sessions, click events, refunds, devices) into a point-in-time churn feature
table, prepares it for learning, rebalances it, trains single and stacked
``pyspark.ml`` classifiers, evaluates and explains them, and publishes a
ranked list of the customers most likely to stop buying.
"""

__version__ = "0.1.0"
