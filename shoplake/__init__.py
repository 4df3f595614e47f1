"""shoplake: a retail lakehouse on Spark.

Daily customer, product and sales files land in a landing zone, are loaded into
raw ("bronze") tables, cleaned and joined into "silver" tables, checked by a
quality gate and summarised into "gold" tables.  Every step is a DataFrame
transformation, so Catalyst plans the joins, aggregations and shuffles.

Sub-packages:

* ``functions``  -- column expressions (title case, dates, money, patterns)
* ``sources``    -- schemas, table access, landing-zone parsing and writing
* ``operators``  -- DataFrame -> DataFrame transforms (silver, gold, checks,
                    reports, history, analytics)
* ``plans``      -- jobs that read the tables of a folder and run operators
* ``streaming``  -- Structured Streaming loaders and incremental aggregates
"""

__version__ = "0.1.0"
