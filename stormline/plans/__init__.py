"""The jobs, grouped by the work they do.

* ``readings`` and ``observation_jobs``: raw sensor readings validated,
  quarantined and averaged into the hourly observation table; completeness,
  gaps, ingest audit and per-station positional pairing.
* ``series``: observations reshaped into long series and training windows.
* ``forecast`` and ``forecast_jobs``: per-series model fitting, forecasts from
  the stored model table, forecast reports and backtests.
* ``requests`` and ``served``: the forecast service's request log validated,
  labelled, answered and rendered as JSON.
* ``incidents``: incident time parsing, counts per type and busiest slots.
* ``classify`` and ``tuning``: cleaning, balancing, splitting and tree-model
  tuning for imbalanced binary classification.
* ``wide``: the two hourly wide exports paired by datetime or by line.
* ``reference_sql``: DuckDB statements (``sql/*.sql``) that state what many
  jobs return, used by the tests.
"""
