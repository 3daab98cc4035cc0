"""The study's jobs, each a function of DataFrames plus a ``run_*`` runner
that reads its named tables from a folder.

- ``etl``: raw submissions or dump text to the feature table.
- ``profile``: summaries, quantiles, tiers and chart histograms.
- ``cohorts``: mean split, balanced cohorts, shared authors.
- ``hypotheses``: Mann-Whitney tests between cohorts and posting times.
- ``models``: least-squares score models and their held-out errors.
- ``history``: authors' records before each post, and forecasts from them.
- ``reports``: scope, success by month and by title word, authors, comments.
- ``diagnostics``: residual histograms, density and 2-D counts.
"""
