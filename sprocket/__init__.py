"""sprocket: a retail sales warehouse built as Spark DataFrame jobs.

Raw customer, product, calendar, sales and returns tables arrive with mixed
date formats, formatted currency, sentinel values and short codes. The
package cleans them (``plans.staging``), models a star schema
(``plans.marts``), reduces it to an all-time KPI scorecard
(``plans.scorecard``) and runs data-quality checks and sales analyses on top.

Layout:

- ``sources``    declared raw schemas, table readers and the atomic table publisher
- ``functions``  column expressions: text cleaning, date handling, exact decimal ratios
- ``operators``  DataFrame operators: lookups, totals, gapless numbering, ranking
- ``plans``      the warehouse models, quality checks and analyses
- ``streaming``  Structured Streaming versions of the scorecard and daily revenue
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
