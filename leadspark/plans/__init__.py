"""Multi-step jobs and the ``(spark, folder)`` entry points of every query."""
