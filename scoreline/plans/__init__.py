"""End-to-end queries. Each module holds pure DataFrame functions and, at the
bottom, entry points taking ``(spark, folder)`` that read the input tables of
``folder`` and return the result DataFrame."""
