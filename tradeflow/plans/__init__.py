"""Business jobs.  Each job function takes ``(spark, base, **params)``.

``base`` is the folder holding the landed tables; parameters default to the
job's standard settings.  Each job has a DataFrame-level core that takes
tables as arguments, so it can be reused in other pipelines and tested on
small hand-made frames.
"""
