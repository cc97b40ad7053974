"""Named queries and jobs over a directory of raw tables, grouped by topic.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. If the result can be expressed in
plain SQL, the same package contains a reference ``.sql`` file named after the function; see ``definitions``.
"""
