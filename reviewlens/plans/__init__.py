"""Ready-made jobs: each reads the review tables from a folder and returns a DataFrame.

Every job is a function ``job(spark, folder, **params)``; the parameters carry
the defaults a daily run uses (for example the as-of instant).
"""

AS_OF = "2024-05-31 00:00:00"
