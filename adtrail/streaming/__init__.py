"""Reports kept current from streams and from batches of new rows.

Streams are Structured Streaming queries over the input folders.  Their
results are versioned tables: each micro-batch commits a complete new
version named by its batch id, so a batch replayed after a restart rewrites
the same version and readers always see a complete table.
"""
