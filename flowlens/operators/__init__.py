"""DataFrame -> DataFrame operators of the engine, partitioned by customer."""
