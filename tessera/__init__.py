"""tessera: Spark-native panel analytics and forum normalisation.

Three families of jobs, all expressed as DataFrame plans that Catalyst optimises:

* forest panel reports: country-by-year forest and land area, period-over-period
  change, regional and income-group shares, bands, top movers and trends;
* forum normalisation: a flat legacy dump of posts and comments turned into five
  keyed tables, with validation, dense keys, incremental loads and integrity audits;
* forum queries: feeds, scores, comment threads of any depth, cascading deletes,
  activity summaries, approximate statistics and streaming maintenance jobs.

Operators live in :mod:`tessera.operators`, table schemas, scans and sinks in
:mod:`tessera.sources`, column expressions in :mod:`tessera.functions`, whole jobs
that read tables from a folder in :mod:`tessera.plans`, and streaming jobs in
:mod:`tessera.streaming`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
