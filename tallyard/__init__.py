"""tallyard: a retail sales warehouse, star schema and report engine on PySpark.

The package turns a flat pet-shop sales feed into a normalized warehouse and a
star schema, profiles and checks the data, computes the sales reports, and
publishes them to several kinds of store.  Every job is a composition of
DataFrame operations; nothing is collected to the driver except scalars and
bounded report payloads.
"""

__all__ = ["session"]
