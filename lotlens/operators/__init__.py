"""DataFrame -> DataFrame building blocks: cleaning rules, quality profile, model and market
aggregates, word counts, line and CSV record parsing, global ordering and sampling."""
