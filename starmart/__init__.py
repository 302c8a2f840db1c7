"""starmart: an online-marketplace order warehouse on Apache Spark.

Raw exports (orders, items, payments, reviews, products, customers, sellers,
geolocation, category translations) are cleaned into silver tables, modelled
into a star schema of six dimensions and three facts, checked for data-quality
faults, and summarised by analytic reports, all as DataFrame jobs.
"""

__version__ = "0.1.0"
