"""Tables maintained incrementally from the ticket and membership streams.

Rows can arrive months late and must still be included, so no watermark could ever expire state.
These jobs therefore keep their state in partitioned tables instead of on the executors, and each
micro-batch reads only the partitions that it affects.

Each job processes the data that has arrived since its last run on the same `target_dir`,
`files_per_batch` files at a time, then returns. Each batch is read once, and its scratch tables are
deleted after it is committed.
"""
