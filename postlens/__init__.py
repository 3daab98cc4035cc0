"""postlens: what makes forum posts score well, as Spark DataFrame jobs.

Subpackages:

- ``sources``: declared-schema readers and writers (JSON Lines, CSV, dump text).
- ``functions``: column functions (epoch parsing, calendar parts, erfc).
- ``operators``: reusable DataFrame operators (skew-safe joins, exact ranks and
  quantiles, histograms, hash sampling, Mann-Whitney U, least squares).
- ``plans``: the study's jobs, each a function of DataFrames plus a runner
  that reads its tables from a folder.
- ``streaming``: the incremental extract and running author counts.
"""

__version__ = "0.1.0"
