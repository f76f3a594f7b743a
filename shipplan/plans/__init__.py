"""Ready-to-run planning jobs.

Every job takes ``(spark, root, run=STANDARD_RUN)``: ``root`` is the folder that
holds the input tables (``<root>/<table>.parquet``) and ``run`` the parameters
of the planning run (``shipplan.settings.RunSettings``). Jobs return a lazy
DataFrame, except those whose result is a written file or table: they write it
under the session's shared folder and return the output read back.
"""
