"""churnkit: customer churn analytics as Spark jobs.

Raw shop exports (user profiles, orders, app events) are ingested, cleaned,
checked and turned into one feature row per active customer, which is then
scored for churn.  Every step is a plain function over DataFrames so the same
code runs on a laptop session and on a large cluster.

Packages: ``sources`` (raw folders, landing lines, tables), ``streaming``
(bronze ingestion), ``functions`` (column expressions), ``operators`` (cleaning,
features, checks, scoring, model, generators) and ``plans`` (jobs over a folder
of shop tables).
"""
