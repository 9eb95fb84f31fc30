"""E-commerce analytics jobs, with one package per domain.

In each package, ``reports`` holds the DataFrame transformations, ``live`` the streaming jobs,
``queries`` the entry points that run both on a data directory, and ``sql`` each query's reference SQL.
"""
