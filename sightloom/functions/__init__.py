"""Native column expressions that run in the JVM and support batch and streaming DataFrames."""
