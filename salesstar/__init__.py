"""salesstar: a Spark-native sales warehouse.

Raw CRM and ERP extracts are loaded into a bronze layer, cleansed into a
silver layer, modelled as a star schema (customer and product dimensions plus
a sales fact) in a gold layer, and analysed with KPI, ranking, trend and
segmentation queries, per-customer and per-product reports and data-quality
checks at every layer.  Every step is a DataFrame transformation on Spark's
built-in functions, so Catalyst and AQE plan the work at any data size.
"""

__version__ = "0.1.0"
