"""Marketplace analytics on Spark.

Cleans, validates and loads the nine raw marketplace tables (orders, items,
payments, reviews, buyers, sellers, products, geolocation and the category
translation), then builds revenue, delivery and review reports, dashboard
tables, cohort retention and RFM customer segments as DataFrame plans.

Subpackages:

* ``sources``    - declared schemas, raw readers, CSV and warehouse I/O
* ``functions``  - shared column expressions (trimming, parsing, rounding)
* ``operators``  - reusable steps: keep-first de-duplication, cleaning,
  data-quality profiles and checks, exact order statistics
* ``plans``      - the business reports built from cleaned tables
* ``streaming``  - incremental versions of cleaning and revenue tables
* ``jobs``       - one function per report taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
