"""strata: layered customer analytics on Apache Spark.

Raw CSV feeds of customers, sales and support interactions are loaded
incrementally into raw tables, cleaned into validated and deduplicated tables,
modelled as a star schema and published as reports, a customer ranking and a
customer-360 view, with data-quality checks at every layer.

Every step is a DataFrame function built on the public PySpark API, so Catalyst
plans the work and the same code runs on a laptop or a large cluster.
"""

__all__ = ["feeds", "storage"]
