"""Complete jobs. Functions named like a report take ``(spark, tables)`` -- ``tables`` being the
folder that holds the Parquet tables -- and return a DataFrame; ``run_*`` functions take input
and output paths and write their results."""
