"""lotlens: Spark jobs that clean, profile and report on used-vehicle sale listings.

The package is organised by what a piece of code is:

* ``functions``  -- Column expressions (price bands, word rules, exact means, text formats).
* ``sources``    -- readers and writers (Parquet tables, CSV extracts, text lines, versioned outputs).
* ``operators``  -- DataFrame -> DataFrame building blocks (cleaning rules, profiles,
                    aggregates, word counts, ordering and sampling, line parsing).
* ``plans``      -- complete jobs built from operators (cleaning job, model and market
                    reports, extract preparation, benchmark subsets, incremental merges).
* ``streaming``  -- Structured Streaming versions of the cleaning job and the reports.

Every job is declared with the DataFrame API so Catalyst can prune columns, push filters
into the Parquet scan and plan partial aggregation; no Python UDF runs in a hot path.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
