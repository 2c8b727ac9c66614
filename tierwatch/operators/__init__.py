"""DataFrame-to-DataFrame transformations, independent of storage paths.

The operators rely on two size bounds. Only dates in the years 1900 to 2999 are parsed, so the list of distinct
dates is small regardless of data volume. For the same reason, a window partitioned by security is small once
its rows are aggregated to one per date. Nothing else is assumed to be small, including the number of
securities per date and the number of raw rows per key.
"""
